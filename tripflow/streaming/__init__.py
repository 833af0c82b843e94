"""Tumbling-window statistics shared by batch and stream, and the
checkpointed stream job that runs them."""
