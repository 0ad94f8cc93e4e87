"""Column functions built from native Spark expressions, usable in both batch and streaming queries."""
