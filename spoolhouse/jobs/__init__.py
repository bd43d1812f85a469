"""Stateful runs that read sources and store tables. Each returns a small run report."""
