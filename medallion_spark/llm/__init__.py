"""Operators that prepare document and chat tables for training language models."""
