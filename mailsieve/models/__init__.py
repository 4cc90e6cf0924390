"""Training, persistence and inference for spam filters."""
