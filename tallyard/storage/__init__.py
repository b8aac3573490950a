"""Storage for results: warehouse layers and scratch space that survives executor loss."""
