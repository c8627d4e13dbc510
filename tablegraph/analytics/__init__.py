"""DataFrame-based graph algorithms for analysing a graph before it is loaded.

The algorithms take edges as ``src`` and ``dst`` and return one row per node ``id``. Iterative ones
save their state to the shared checkpoint directory, so losing an executor only requires recomputing
a few steps.
"""
