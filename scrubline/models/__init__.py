"""Models trained on human labels to suggest additional data for erasure."""
