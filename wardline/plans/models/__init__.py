"""Models trained with Spark MLlib and evaluated on held-out data."""
