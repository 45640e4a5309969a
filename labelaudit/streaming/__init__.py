"""Structured Streaming jobs: decisions into the evaluation table, and the
similarity index kept in step with the comment table's change feed."""
