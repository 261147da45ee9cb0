"""Jobs that write to the store: loads, backfills, merges and corrections."""
