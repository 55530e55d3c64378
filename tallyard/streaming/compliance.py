"""Streaming jobs that enforce calendar restrictions on row changes and audit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.dates import seconds_between
from tallyard.operators import audit_trail, gate
from tallyard.operators.audit_trail import ENTRY_COLUMNS, SUMMARY_COLUMNS, IMAGE_COLUMNS
from tallyard.operators.calendar_rule import with_restriction
from tallyard.operators.feeds import filter_table_changes, deduplicate
from tallyard.operators.investigations import sessionize_denials
from tallyard.plans.records import build_missing_denial_outputs
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.sources import history
from tallyard.sources.layout import get_partition_names
from tallyard.sources.outputs import (
    AppendOutput,
    TruncateOutput,
    Output,
    PartitionedOutput,
)
from tallyard.sources.schemas import FEED_SCHEMAS
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store
from tallyard.streaming import runner

_ROUTE_TABLES = ("allowed_changes", "denied_changes")
_LAST_DAY_EXPR = "to_date(last_ts)"


def stream_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route resource changes to ``allowed_changes`` or ``denied_changes``, and return their union.

    Each denial is also appended to ``security_violations`` and ``audit_log``, which extend the
    input's logs and ID sequences. The two routing tables start empty, even if the input has them.
    """
    source = Store(spark, data_dir)
    decision_columns = ("restriction", "error_code", "error_message")

    def process_batch(evaluated_df: DataFrame, store: Store) -> dict[str, Output]:
        denied_df = gate.denied_changes(evaluated_df)
        return {
            "allowed_changes": AppendOutput(gate.allowed_changes(evaluated_df)),
            "denied_changes": AppendOutput(
                denied_df.select(*FEED_SCHEMAS["row_changes"].names, *decision_columns)
            ),
            **build_missing_denial_outputs(source, denied_df, store),
        }

    changes = filter_table_changes(
        source.stream("row_changes", files_per_batch), rules.RESOURCES
    )
    target = source.output(out_dir)
    if target.version == 0:
        target.update(
            dict.fromkeys(_ROUTE_TABLES, TruncateOutput()), others_from=source
        )
    store = runner.run_stream(
        gate.judge(deduplicate(changes), source.read("holidays")),
        target,
        process_batch,
        every,
    )
    is_allowed = F.col("restriction").isNull().alias("allowed")
    return union_all(*store.tables(*_ROUTE_TABLES)).select(
        "seq",
        "ts",
        "op",
        "res_id",
        "user_name",
        is_allowed,
        "restriction",
        "error_code",
    )


def stream_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append an entry to ``audit_trail`` for each allowed change, and return the table."""
    source = Store(spark, data_dir)

    def process_batch(changes: DataFrame, _: Store) -> dict[str, Output]:
        is_allowed = (F.col("table_name") != rules.RESOURCES) | F.col(
            "restriction"
        ).isNull()
        allowed_df = with_restriction(changes, source.read("holidays")).where(
            is_allowed
        )
        entries = audit_trail.success_entries(allowed_df).select("seq", *ENTRY_COLUMNS)
        return {"audit_trail": AppendOutput(entries)}

    row_changes = source.stream("row_changes", files_per_batch)
    changes = filter_table_changes(
        row_changes, rules.RESOURCES, rules.USAGE_LOG, rules.REORDERS
    )
    store = runner.run_stream(
        deduplicate(changes), source.output(out_dir), process_batch, every
    )
    return store.read("audit_trail").select("seq", *SUMMARY_COLUMNS, *IMAGE_COLUMNS)


def stream_denial_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    min_denials: int = 3,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's denials into bursts, then update and return ``denial_alerts``.

    Bursts with at least ``min_denials`` denials become alerts. The job also stores ``denials`` by
    day and ``bursts`` of every size, because a late denial can extend a burst or merge two of them.
    """
    source = Store(spark, data_dir)
    gap_seconds = 60 * gap_minutes

    def process_batch(new: DataFrame, store: Store) -> dict[str, Output]:
        if "denials" in store:
            denials_output = AppendOutput(new)
            bursts, affected_days = _recompute_bursts(new, store, gap_seconds)
        else:
            denials_output = PartitionedOutput(new, "to_date(ts)", ["user_name", "ts"])
            bursts = sessionize_denials(new, gap_seconds)
            affected_days = None
        bursts = stage(bursts)
        alerts = bursts.where(F.col("denials") >= min_denials)
        return {
            "denials": denials_output,
            "bursts": PartitionedOutput(
                bursts, _LAST_DAY_EXPR, ["user_name"], affected_days
            ),
            "denial_alerts": PartitionedOutput(
                alerts, _LAST_DAY_EXPR, ["user_name"], affected_days
            ),
        }

    changes = filter_table_changes(
        source.stream("row_changes", files_per_batch), rules.RESOURCES
    )
    denied_df = with_restriction(changes, source.read("holidays")).where(
        "restriction IS NOT NULL"
    )
    deduplicated_df = deduplicate(denied_df.select("seq", "ts", "user_name", "res_id"))
    return runner.run_stream(
        deduplicated_df, source.output(out_dir), process_batch, every
    ).read("denial_alerts")


def _recompute_bursts(
    new: DataFrame, store: Store, gap_seconds: int
) -> tuple[DataFrame, set[str]]:
    """Return the bursts ending on days the new denials can affect, and the partitions to replace.

    For each user, only bursts that end no earlier than ``gap_seconds`` before the user's first new
    denial are recomputed.
    """
    earliest_denials = new.groupBy("user_name").agg(F.min("ts").alias("earliest_new"))
    lookback_ts = F.col("ts") - F.make_dt_interval(secs=F.lit(gap_seconds))
    recent_bursts = store.read(
        "bursts", history.partition_filter_from_day(history.first_day(new, lookback_ts))
    )
    bursts = join_lookup(recent_bursts, earliest_denials, ["user_name"])
    is_affected = (
        seconds_between(F.col("last_ts"), F.col("earliest_new")) <= gap_seconds
    )
    replay_starts = stage(
        union_all(earliest_denials, bursts.where(is_affected))
        .groupBy("user_name")
        .agg(F.min(F.least("earliest_new", "first_ts")).alias("restart"))
    )
    denials_to_replay = (
        store.read(
            "denials",
            history.partition_filter_from_day(
                history.first_day(replay_starts, "restart")
            ),
        )
        .join(replay_starts, "user_name")
        .where(F.col("ts") >= F.col("restart"))
        .drop("restart")
    )
    unchanged_bursts = bursts.where(~is_affected.eqNullSafe(True)).drop("earliest_new")
    recomputed_bursts = sessionize_denials(
        new.unionByName(denials_to_replay), gap_seconds
    )
    return recomputed_bursts.unionByName(unchanged_bursts), get_partition_names(
        recent_bursts, _LAST_DAY_EXPR
    )
