"""Models trained on the relay's own logs."""
