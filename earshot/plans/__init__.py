"""Batch jobs that move records between lake zones. Each is idempotent and safe to rerun after an interruption."""
