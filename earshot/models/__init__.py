"""Models trained on or applied to posts. Training and prediction both run on Spark."""
