"""Readers: stored zone tables, raw JSON-lines landing files and raw lines."""
