"""Approximate nearest neighbour cosine search over balanced posting lists with boundary replication."""

from skylag.llm.neighbours.index import PostingIndex, Probing

__all__ = ["PostingIndex", "Probing"]
