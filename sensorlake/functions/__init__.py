"""Column expressions shared by the operators (all built-in, JVM-side)."""

from sensorlake.functions.columns import count_rows, is_null_count, null_sum, percent

__all__ = ["count_rows", "is_null_count", "null_sum", "percent"]
