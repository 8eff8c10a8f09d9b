"""Log analytics implemented as DataFrame transformations over log lines.

A redelivered entry appears as an exact duplicate row. Where entries must be counted once, the
required columns are projected before deduplication, so raw lines stay out of the shuffle
and duplicates are removed map-side.
"""
