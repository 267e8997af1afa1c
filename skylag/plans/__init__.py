"""Utilities for multi-pass jobs: shared storage, checkpointing and iteration."""
