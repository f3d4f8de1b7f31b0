"""Utilities for processing large, skewed data: size checks, hot-key handling and checkpointing."""
