"""Structured Streaming versions of the consent gates, the training join and the per-user counts."""
