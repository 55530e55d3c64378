"""A journal of the events a stream has processed, used to replay them when late data arrives."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.primitives.keyed import filter_by_ids, last_per_key, join_lookup
from tallyard.sources import history
from tallyard.sources.outputs import AppendOutput, Output, PartitionedOutput
from tallyard.sources.schemas import create_empty_df
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store

JOURNAL_TABLE = "journal"

# The balance column that holds the timestamp of the resource's latest event.
LATEST_CALL_COLUMN = "latest_call"


@dataclass(frozen=True)
class Journal:
    """An append-only table partitioned by day. Changed outcomes are appended with a higher ``revision``."""

    stored: Store
    keys: Sequence[str]
    schema: str

    def entries(self, evaluated_df: DataFrame) -> DataFrame:
        """Conform evaluated events to the journal schema."""
        return evaluated_df.to(StructType.fromDDL(self.schema))

    def since(self, start_times: DataFrame) -> DataFrame:
        """Stage and return the latest revision of each entry at or after its resource's ``since`` time.

        Earlier date partitions are pruned, and the ``res_id`` filter is pushed down to the scan.
        """
        if JOURNAL_TABLE not in self.stored or start_times.isEmpty():
            return create_empty_df(self.stored.spark, StructType.fromDDL(self.schema))
        df = self.stored.read(
            JOURNAL_TABLE,
            history.partition_filter_from_day(history.first_day(start_times, "since")),
        )
        matching_df = filter_by_ids(df, start_times.select("res_id"))
        in_range_df = join_lookup(matching_df, start_times, ["res_id"], "inner").where(
            F.col("ts") >= F.col("since")
        )
        return stage(self.entries(last_per_key(in_range_df, self.keys, ["revision"])))

    def overtaken(self, balances: DataFrame) -> DataFrame:
        """Return the entries to replay because of late events. In-order events need no journal read."""
        late_df = balances.where(F.col("since") <= F.col(LATEST_CALL_COLUMN))
        return self.since(late_df.select("res_id", "since"))

    def adding(self, entries: DataFrame) -> dict[str, Output]:
        """Build the output that appends new and revised entries."""
        versioned_df = entries.withColumn("revision", F.lit(self.stored.version))
        if JOURNAL_TABLE in self.stored:
            return {JOURNAL_TABLE: AppendOutput(versioned_df)}
        return {
            JOURNAL_TABLE: PartitionedOutput(
                versioned_df, "to_date(ts)", ["res_id", *self.keys]
            )
        }


def get_call_time_ranges(events: DataFrame) -> DataFrame:
    """Return the earliest (``since``) and latest (``until``) event time for each resource."""
    time_bounds = F.min("ts").alias("since"), F.max("ts").alias("until")
    return events.dropna(subset="res_id").groupBy("res_id").agg(*time_bounds)
