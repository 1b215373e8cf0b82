"""DataFrame-to-DataFrame jobs: validation, star schema, ledger and fees."""
