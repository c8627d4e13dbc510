"""Data profiling and quality checks that preview the effect of a graph plan before export."""
