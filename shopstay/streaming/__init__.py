"""Structured Streaming versions of the order, booking and feed jobs."""
