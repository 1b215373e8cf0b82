"""Readers: warehouse tables, landing folders and statement records."""
