"""Library tests. All hospitals, locations and metrics used here are synthetic."""
