"""Key-based join, deduplication and merge helpers."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import or_zero
from tallyard.functions.text import build_struct

MAX_BROADCAST_SETTING = "spark.tallyard.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20

# Estimated size of a row of a few fixed-width columns in a broadcast hash table.
_ESTIMATED_ROW_BYTES = 64

# Maximum number of ids to push down to a scan as an IN list.
_MAX_IN_LIST_IDS = 1000

# Maximum number of 64-bit words in :func:`split_by_bloom_filter`. Only affects performance.
_FILTER_WORDS = 1 << 18


def broadcast_if_small(
    staged: DataFrame, variable_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to a staged DataFrame if its estimated size is within the limit.

    ``variable_bytes`` is the additional size per row of string and array columns.
    """
    max_bytes = staged.sparkSession.conf.get(
        MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    estimated_bytes = (
        staged.agg(F.sum(F.lit(variable_bytes) + _ESTIMATED_ROW_BYTES)).first()[0] or 0
    )
    return F.broadcast(staged) if estimated_bytes <= int(max_bytes) else staged


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate that has one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregate on the join key does not. The rebalance hint adds that shuffle and also
    exposes the aggregate's actual size, so it is broadcast if and only if it is small.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``df`` to the staged integer ``ids``, using a predicate that is pushed down.

    A small id set becomes an IN list, so Parquet can skip the data between ids. A larger one
    becomes a range filter followed by a semi join.
    """
    (key,), distinct_ids = ids.columns, ids.dropna().distinct()
    id_literals = [str(row[key]) for row in distinct_ids.take(_MAX_IN_LIST_IDS + 1)]
    if len(id_literals) <= _MAX_IN_LIST_IDS:
        return df.where(
            f"{key} IN ({', '.join(id_literals)})" if id_literals else "false"
        )
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    return join_lookup(
        df.where(F.col(key).between(min_id, max_id)), distinct_ids, [key], "left_semi"
    )


def split_by_bloom_filter(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match the integer ``ids`` and rows that definitely don't.

    Only a bounded-size Bloom filter is broadcast, regardless of the number of ids. ``df`` is not
    shuffled, and a subsequent join on the id only needs the first DataFrame.
    """
    (key,) = ids.columns
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = or_zero("_bits").bitwiseAND(mask) == mask
    return probed.where(might_match).select(df.columns), probed.where(
        ~might_match
    ).select(df.columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _select_one_per_key(F.min_by, df, keys, order)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _select_one_per_key(F.max_by, df, keys, order)


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    deleted: Column | None = None,
) -> DataFrame:
    """Apply full-row upserts and deletes to a snapshot. Expects at most one change per key."""
    upserts = changes if deleted is None else changes.where(~deleted)
    unchanged = snapshot.join(changes.select(*keys), list(keys), "left_anti")
    return upserts.select(*snapshot.columns).unionByName(unchanged)


def update_totals(
    totals: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    deltas: Mapping[str, Column],
    sign: int = 1,
) -> DataFrame:
    """Add each delta's per-key sum to its column in ``totals``, or subtract it if ``sign`` is -1."""
    sums = build_struct(**{name: F.sum(delta) for name, delta in deltas.items()})
    updated_cols = {
        name: (F.col(name) + or_zero(f"_sums.{name}") * sign).cast(
            totals.schema[name].dataType
        )
        for name in deltas
    }
    joined = totals.join(df.groupBy(*keys).agg(sums.alias("_sums")), list(keys), "left")
    return joined.withColumns(updated_cols).drop("_sums")


def get_changed_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the rows of ``new`` that are not in ``old``, using null-safe comparison."""
    row_struct = F.struct(*new.columns)
    return new.join(
        old.select(row_struct.alias("_old")), row_struct == F.col("_old"), "left_anti"
    )


def filter_subset_changes(
    new: DataFrame, old: DataFrame, keys: Sequence[str], predicate: Column
) -> DataFrame:
    """Return the changed rows of ``new`` that match ``predicate`` now or matched it in ``old``."""
    no_longer_matching = new.where(~predicate).join(
        old.where(predicate).select(*keys), list(keys), "left_semi"
    )
    return get_changed_rows(new.where(predicate), old).unionByName(no_longer_matching)
