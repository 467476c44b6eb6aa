"""Reusable relational steps: lookup joins, data checks, reconciliation, dictionary queries,
type 2 history and order validation."""
