"""Operators and jobs that prepare text collections for training language models."""
