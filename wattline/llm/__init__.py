"""Operators that turn documents into training data for language models."""
