"""The weekly report, its archives, and other output tables for report users and analysts."""
