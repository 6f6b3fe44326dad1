"""Traversal and analysis of the bipartite graph of persons and movies."""
