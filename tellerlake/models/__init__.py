"""Models trained on the star schema. Training is deterministic regardless of input partitioning."""
