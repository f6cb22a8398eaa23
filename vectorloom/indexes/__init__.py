"""Persisted indexes for approximate nearest neighbour search.

Each index consists of a large table and a small model that references it. The model is written last, so an
interrupted build leaves the previous index in use.
"""
