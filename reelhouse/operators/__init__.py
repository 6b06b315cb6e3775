"""Reusable DataFrame operators: current versions, keyed writes, checks, graphs, pair counts."""
