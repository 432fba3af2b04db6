"""Ordered per-group operations that stay distributed under heavy key skew."""
