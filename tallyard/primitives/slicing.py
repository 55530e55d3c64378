"""Order-preserving salting: split large groups into contiguous slices of similar size.

A random salt spreads a hot key but loses the ordering that running totals need. Here the slice
boundaries are sampled, as in a range partitioner, and embedded in the plan as a literal. A row's
slice then depends only on its own values, so assignment is deterministic across task retries.
Results are the same for any boundaries; the sample only affects how balanced the slices are.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyard.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"

# Groups with up to this many rows are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.tallyard.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# These bound the slice count and sample size by the number of shuffle partitions,
# regardless of data volume.
SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 50

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured row count up to which a group is not split."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


class SlicePartitioner:
    """Range-partitions a table's large groups into slices. Without keys, the table is one group.

    Slice IDs start at 1 and run across all sliced groups; ``spans`` holds each group's ID range.
    Rows of all other groups are in slice 0. If no group is sliced, no slice column is needed;
    ``partition_by`` lists the columns to partition on in either case.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.key = (
            F.struct(*keys) if keys else F.struct(F.lit(None).cast("int").alias("all"))
        )
        self.place = F.struct(*order)
        positions_df = df.select(self.key.alias("key"), self.place.alias("place"))
        self._position_type = positions_df.schema
        group_boundaries = _sample_slice_boundaries(positions_df) or (
            [] if keys else [("{}", [])]
        )

        self.spans: list[range] = []
        self._starts: list[str] = []
        for group_key, boundaries in group_boundaries:
            first_slice_id = len(self._starts) + 1
            # Nulls sort first, so a null sort key is the lower bound of the group's first slice.
            self._starts += [
                f'{{"key":{group_key},"place":{start}}}'
                for start in ("null", *boundaries)
            ]
            self.spans.append(range(first_slice_id, len(self._starts) + 1))
        self.partition_by = [SLICE_COLUMN, *keys] if self.spans else list(keys)

    @property
    def has_cuts(self) -> bool:
        """Whether any group has more than one slice."""
        return any(len(span) > 1 for span in self.spans)

    @property
    def has_crowded_place(self) -> bool:
        """Whether a single sort key, which cannot be split, has more rows than fit in a slice."""
        return len(set(self._starts)) < len(self._starts)

    def in_cut_group(self) -> Column:
        """Check whether the row belongs to a sliced group."""
        return F.array_contains(self._cut_keys(), self.key)

    def start_of(self, slice_id: Column) -> Column:
        """Return a slice's lower bound (``key`` and ``place``), or null if it does not exist."""
        return F.get(self._literal(self._starts), slice_id - 1)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, using a binary search unrolled into generated code."""
        if not self.spans:
            return df
        position = F.struct(self.key.alias("key"), self.place.alias("place"))
        df = df.withColumns(
            {
                _POSITION_COLUMN: F.when(self.in_cut_group(), position),
                SLICE_COLUMN: F.lit(0),
            }
        )
        node = F.col(SLICE_COLUMN)
        for level in reversed(range(len(self._starts).bit_length())):
            pivots = self._literal(self._starts[2**level - 1 :: 2 ** (level + 1)])
            branch_bit = F.when(
                F.get(pivots, node) <= F.col(_POSITION_COLUMN), 1
            ).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, node * 2 + branch_bit)
        # The explode stops the optimizer from inlining the search into a later filter on the slice ID.
        return df.withColumn(SLICE_COLUMN, F.explode(F.array(node))).drop(
            _POSITION_COLUMN
        )

    def repeat_per_slice(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key, for a salted join."""
        if not self.spans:
            return lookup_df
        slice_ids = F.from_json(
            F.lit(json.dumps([[0], *map(list, self.spans)])), "array<array<int>>"
        )
        group_index = F.array_position(self._cut_keys(), self.key).cast("int")
        return lookup_df.withColumn(
            SLICE_COLUMN, F.explode(F.get(slice_ids, group_index))
        )

    def _cut_keys(self) -> Column:
        return self._literal([self._starts[span[0] - 1] for span in self.spans])["key"]

    def _literal(self, positions: Sequence[str]) -> Column:
        """Build an array of JSON positions that Spark constant-folds into one literal at any size."""
        return F.from_json(
            F.lit(f"[{','.join(positions)}]"),
            ArrayType(self._position_type),
            _JSON_OPTIONS,
        )


def _sample_slice_boundaries(positions_df: DataFrame) -> list[tuple[str, list[str]]]:
    """Return each large group's key and slice boundaries, sorted and encoded as JSON."""
    spark = positions_df.sparkSession
    row_count = positions_df.count()
    target_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    rows_per_slice = max(get_min_slice_rows(spark), row_count // target_slices)
    if row_count <= rows_per_slice:
        return []
    stride = min(rows_per_slice, SAMPLED_ROWS_PER_SLICE)
    boundaries = F.filter(
        "sampled", lambda _, index: (index > 0) & (index % stride == 0)
    )
    large_groups_df = (
        positions_df.sample(stride / rows_per_slice, seed=0)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("place")).alias("sampled"))
        .where(F.size("sampled") > stride)
    )
    group_boundaries = F.struct(
        "key",
        F.to_json("key", _JSON_OPTIONS).alias("group"),
        F.transform(
            boundaries, lambda boundary: F.to_json(boundary, _JSON_OPTIONS)
        ).alias("places"),
    )
    sorted_df = large_groups_df.agg(
        F.sort_array(F.collect_list(group_boundaries)).alias("cuts")
    )
    return list(zip(*sorted_df.select("cuts.group", "cuts.places").first()))
