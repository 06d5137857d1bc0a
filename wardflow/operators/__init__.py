"""Reusable DataFrame operators for building jobs. Each stays parallel under heavy key skew."""
