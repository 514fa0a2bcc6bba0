"""Operators that turn a corpus of raw texts into training data."""
