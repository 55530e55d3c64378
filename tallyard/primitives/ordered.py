"""Skew-tolerant window operations: running totals, lag/lead, row numbers and quantiles.

``Window.partitionBy(key)`` processes a whole group in one task. :class:`OrderedGroups` instead runs
the window on slices of the large groups and combines each result with state from the other slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyard.primitives.measures import WindowMeasure, group_sum, row_number
from tallyard.primitives.slicing import SLICE_COLUMN, SlicePartitioner


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key, with each group sorted ascending by ``order``, nulls first.

    All operations share the same partitioning, so chaining them shuffles the rows only once.
    """

    sliced: DataFrame
    order: Sequence[str]
    slicing: SlicePartitioner

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group and slice the rows. This scans the keys eagerly, so stage expensive inputs first."""
        partitioner = SlicePartitioner(df, keys, order)
        return cls(partitioner.label(df), order, partitioner)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, without the internal slice column."""
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def window(self) -> WindowSpec:
        """The window spec over one slice of one group."""
        return Window.partitionBy(*self.slicing.partition_by).orderBy(*self.order)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent measures see only the matching ones."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns other than the group keys and sort columns."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def without_repeats(self) -> OrderedGroups:
        """Deduplicate rows with the same group and sort key, such as a call delivered twice.

        This needs no extra shuffle unless one sort key has more duplicates than fit in a slice.
        """
        if self.slicing.has_crowded_place:
            deduplicated_df = self.sliced.dropDuplicates(
                [*self.slicing.partition_by, *self.order]
            )
            return replace(self, sliced=deduplicated_df)
        sort_key = self.slicing.place
        flagged_df = self.sliced.withColumn(
            "_repeat", F.lag(sort_key).over(self.window).eqNullSafe(sort_key)
        )
        return replace(self, sliced=flagged_df.where(~F.col("_repeat")).drop("_repeat"))

    def joined(self, lookup_df: DataFrame, how: str = "left") -> OrderedGroups:
        """Join a lookup table with one row per key, using the slice ID as the salt."""
        salted_df = self.slicing.repeat_per_slice(lookup_df)
        return replace(
            self, sliced=self.sliced.join(salted_df, self.slicing.partition_by, how)
        )

    def measured(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add a column for each measure, computed over the row's group."""
        return self._measured(measures, tie=None)

    def measured_among_ties(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add measures computed over the group's rows that tie on the first sort column."""
        return self._measured(measures, tie=self.order[0])

    def _measured(
        self, measures: dict[str, WindowMeasure], tie: str | None
    ) -> OrderedGroups:
        window = self.window
        if tie:
            window = Window.partitionBy(*self.slicing.partition_by, tie).orderBy(
                *self.order[1:]
            )
        df = self.sliced.withColumns(
            {name: measure.local(window) for name, measure in measures.items()}
        )
        carry_cols = dict.fromkeys(measures, F.lit(None))
        if self.slicing.has_cuts:
            join_key = F.struct(SLICE_COLUMN, tie) if tie else F.col(SLICE_COLUMN)
            # Safe to broadcast: at most two rows per slice, and shuffle partitions bound the slice count.
            carry_df = F.broadcast(self._carries(measures, join_key, tie))
            df = df.join(carry_df, join_key == F.col("_piece"), "left")
            carry_cols = {name: F.col("_carry")[name] for name in measures}
        result_cols = {
            name: measure.combine(F.col(name), carry_cols[name])
            for name, measure in measures.items()
        }
        return replace(
            self, sliced=df.withColumns(result_cols).drop("_piece", "_carry")
        )

    def _carries(
        self, measures: dict[str, WindowMeasure], join_key: Column, tie: str | None
    ) -> DataFrame:
        start = self.slicing.start_of(F.col(SLICE_COLUMN))
        sliced_df = self.sliced.where(self.slicing.in_cut_group())
        tie_cols = [tie] if tie else []
        if tie:
            # Only ties at a slice's two boundaries can extend into another slice.
            end = self.slicing.start_of(F.col(SLICE_COLUMN) + 1)
            at_start, at_end = (
                F.col(tie).eqNullSafe(boundary["place"][tie])
                for boundary in (start, end)
            )
            sliced_df = sliced_df.where(at_start | at_end)
        summary_df = sliced_df.groupBy(SLICE_COLUMN, *tie_cols).agg(
            *(
                measure.summary(self.slicing.place).alias(name)
                for name, measure in measures.items()
            )
        )
        group_window = Window.partitionBy(start["key"], *tie_cols).orderBy(SLICE_COLUMN)
        carry_cols = [
            measure.carry(F.col(name), group_window).alias(name)
            for name, measure in measures.items()
        ]
        return summary_df.select(
            join_key.alias("_piece"), F.struct(*carry_cols).alias("_carry")
        )


def add_sequence_numbers(
    df: DataFrame, output_col: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ascending sort order, starting at ``after`` + 1."""
    sort_keys = {
        f"_order_{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(order)
    }
    global_group = OrderedGroups.of(df.withColumns(sort_keys), [], list(sort_keys))
    numbered_df = global_group.measured(_number=row_number()).rows
    return numbered_df.select((F.col("_number") + after).alias(output_col), "*").drop(
        "_number", *sort_keys
    )


def with_group_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Add the row number within each group (``place``) and ``group_size``, for exact quantiles."""
    groups = OrderedGroups.of(df, keys, order)
    return groups.measured(place=row_number(), group_size=group_sum(F.lit(1)))


def median(value_col: str) -> Column:
    """Return an exact median aggregate for the output of :func:`with_group_positions`."""
    return F.avg(
        F.when(
            (F.col("place") * 2 - F.col("group_size")).between(0, 2), F.col(value_col)
        )
    )


def is_quartile_row(quartile: int) -> Column:
    """Check whether the row is at the given quartile, rounding up. Requires :func:`with_group_positions`."""
    return (F.col("place") * 4 - F.col("group_size") * quartile).between(0, 3)
