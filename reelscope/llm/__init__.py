"""Operators that prepare text and embedding tables as training data."""
