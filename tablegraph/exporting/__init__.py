"""Export source tables as import sets."""
