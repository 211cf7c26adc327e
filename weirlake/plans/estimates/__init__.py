"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""
