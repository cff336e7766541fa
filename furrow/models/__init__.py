"""Models trained on warehouse data. Training is deterministic."""
