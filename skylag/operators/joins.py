"""Join helpers for DataFrames that share key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys``, treating nulls as equal like ``groupBy`` does. Keeps the left keys.

    The key columns must have the same types on both sides. Their hash comes first in the join
    condition, because a sort-merge join sorts much faster when its first key has high cardinality.
    """
    right_aliases = {name: f"right_{name}" for name in join_keys}
    hash_predicate = f"xxhash64({', '.join(right_aliases)}) = xxhash64({', '.join(right_aliases.values())})"
    key_predicates = [f"{name} <=> {alias}" for name, alias in right_aliases.items()]
    join_condition = F.expr(" AND ".join([hash_predicate, *key_predicates]))
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
