"""Joins between large, skewed tables and lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.frames import with_columns, project
from oddsmith.operators.sizes import fits_broadcast
from oddsmith.runtime import get_shuffle_partitions

# Use several salts per shuffle partition to even out hash partitioning collisions.
SALTS_PER_PARTITION = 8
MAX_SALTS = 4096


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``fact_df`` to ``lookup_df``, which must have one row per key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise a frequent-items sketch
    finds the hot keys in ``fact_df``. Their rows are salted across many tasks, and only the lookup
    rows for those keys are replicated.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)

    n_salts = min(
        SALTS_PER_PARTITION * get_shuffle_partitions(fact_df.sparkSession), MAX_SALTS
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    freq_items_df = project(fact_df, key=key_hash).freqItems(
        ["key"], support=2 / n_salts
    )
    hot_keys = ", ".join(f"{key}L" for key in freq_items_df.first()[0])
    is_hot = f"{key_hash} IN ({hot_keys})" if hot_keys else "false"

    # Spark cannot hash map or variant types, even when nested in other types.
    hashable_cols = [
        name
        for name, dtype in fact_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hash_args = ", ".join("`" + name.replace("`", "``") + "`" for name in hashable_cols)
    # The partition id spreads out exact duplicates. Both terms are stable across task retries.
    salt_expr = f"pmod(bigint(hash({hash_args})) + spark_partition_id(), {n_salts})"
    salted_df = project(fact_df, "*", _salt=f"IF({is_hot}, int({salt_expr}), 0)")
    replicated_df = with_columns(
        lookup_df, _salt=f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
