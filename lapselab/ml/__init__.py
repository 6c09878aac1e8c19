"""Spark ML stages and the per-family boosted-tree training and scoring."""
