"""Relational operators used by the jobs: classification, latest-row, top-k, graphs."""
