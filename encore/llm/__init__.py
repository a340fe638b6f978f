"""Preparing documents as training data: cleaning, deduplication, mixing and sharding.

Each module holds one operator with its own general interface; `jobs` applies them to the tables of
one folder (`documents`, `embeddings`, `benchmark`, `labels`).
"""
