"""Nearest-neighbour search over actor embeddings."""
