"""Node and edge tables derived from source data, and subgraph exports for smaller loads."""
