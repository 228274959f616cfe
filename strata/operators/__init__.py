"""Reusable relational steps built from Spark's own operators."""
