"""Load pipelines and the warehouse they write."""
