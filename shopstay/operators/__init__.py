"""Reusable DataFrame operators: ranking, shares, integrity checks, merges, graphs."""
