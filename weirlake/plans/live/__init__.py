"""Tables maintained incrementally by streaming queries.

Each `start_*` function returns a running query. If `every` is set, the query commits at that trigger interval until
stopped; otherwise it processes the available data and stops. All queries resume from their checkpoint without duplicates.
"""
