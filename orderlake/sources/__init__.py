"""Readers for landed batch files, CSV export lines and the JSON order feed."""
