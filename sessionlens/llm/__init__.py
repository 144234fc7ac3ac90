"""Operators that prepare document collections as training text for language models."""
