"""Feed ingestion: reading raw files, cleaning, row validation and reject logging."""
