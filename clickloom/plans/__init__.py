"""Migration pipeline: the base and final stages, their orchestration, and incremental updates to saved tables."""
