"""Learned helpers built on Spark ML (distributed training and scoring)."""
