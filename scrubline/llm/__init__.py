"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Each operator has a module of its own; the
numpy routines that run inside tasks are in :mod:`scrubline.llm.kernels`.
"""
