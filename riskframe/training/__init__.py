"""Gradient-boosted tree training."""
