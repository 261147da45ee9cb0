"""Pre-load audits: validation failures, change previews and late-arriving data."""
