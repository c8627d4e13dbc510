"""Inspect import sets and load them into a stored graph or a running database."""
