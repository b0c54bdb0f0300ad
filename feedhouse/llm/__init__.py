"""Operators that prepare training data for language models: documents, vectors and conversations."""
