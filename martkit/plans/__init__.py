"""Warehouse models and the jobs that build, check, migrate and reconcile them."""
