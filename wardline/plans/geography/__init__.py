"""Geospatial analysis: nearest available ICUs, beds within a radius, and service areas."""
