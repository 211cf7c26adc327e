"""Storage layer: partitioned zones, replaceable snapshots, catalog tables and scratch space.

Each location assumes a single writer at a time. Readers need no coordination.
"""
