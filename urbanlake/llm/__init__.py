"""Operators that prepare text, chat and vectors for training language models."""
