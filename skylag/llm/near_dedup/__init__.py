"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification."""

from skylag.llm.near_dedup.groups import drop_near_duplicates, find_near_duplicates
from skylag.llm.near_dedup.signatures import CirculantMinHash, Similarity

__all__ = [
    "CirculantMinHash",
    "Similarity",
    "drop_near_duplicates",
    "find_near_duplicates",
]
