"""Incrementally update a stored graph from a change feed, avoiding a full re-export."""
