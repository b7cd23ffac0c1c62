"""Operators that prepare text for training language models: scoring, matching, cutting, encoding."""
