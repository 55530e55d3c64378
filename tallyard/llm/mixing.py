"""Source mixing to target weights, with integer copy counts chosen by pivotal dependent rounding.

All documents in a source have the same fractional sampling rate. Rounding each independently would
miss the target through sampling variance. The pivotal method (Deville and Tillé, 1998) instead
randomly shifts probability between two documents until one has an integer count, preserving their
combined word count and each one's expected value. The other is carried into the next step of a
tree reduction, which leaves at most one undecided document per source.

The implementation uses only Spark SQL expressions, and all randomness is derived from hashes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import (
    WORD_PATTERN,
    Corpus,
    temp_column_name,
    stage_and_release,
    clean_text_column,
)
from tallyard.primitives.keyed import broadcast_if_small, union_all
from tallyard.primitives.measures import group_sum, running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import releases_stages

# Approximate number of candidates per node of the reduction tree, regardless of source size.
FAN_IN = 64

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its source's size and ``target``, and its ``copies``.

    ``weights`` gives a ``weight`` per ``source``; null is treated as a regular source. A budget of
    ``share`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed. Each source ends up
    within half a document of its target. Sources without a positive weight, and null or blank
    texts, get no copies.
    See :mod:`tallyard.llm` for handling of long texts, duplicate rows, column conflicts and empty input.
    """
    corpus = Corpus.of(docs, id_col)
    plan_df = _build_mix_plan(
        corpus, weights, share, max_copies, seed, text_col, source_col
    )
    return corpus.annotated(
        plan_df, lambda row: {name: row[name] for name in _PLAN_COLUMNS}
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each document unchanged, repeated by the number of copies from :func:`plan_mix`."""
    corpus = Corpus.of(docs, id_col)
    copies_col = temp_column_name()
    plan_df = _build_mix_plan(
        corpus, weights, share, max_copies, seed, text_col, source_col
    )
    # The plan has one row per document, so never broadcast it. A hash join avoids sorting the texts.
    copies_df = plan_df.select("key", "copies").hint("shuffle_hash")
    joined_df = corpus.annotated(copies_df, lambda row: {copies_col: row["copies"]})
    return joined_df.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)


def compute_source_targets(
    sources_df: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` to a staged DataFrame with ``source``, ``source_size`` and ``weight`` columns.

    Uses water-filling: sources reach their cap in ascending order of cap / weight. For each source,
    assuming that all earlier ones are capped gives a candidate level (words per unit of weight) for
    the remaining sources. The true level is the maximum of these candidates.
    """
    cap = F.col("source_size").cast("double") * max_copies
    budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    weighted_df = sources_df.where(F.col("weight") > 0).withColumn(
        "headroom", cap / F.col("weight")
    )
    running_totals = OrderedGroups.of(weighted_df, [], ["headroom", "source"]).measured(
        spent=running_sum(cap, own_row=False),
        served=running_sum("weight", own_row=False),
        all_weight=group_sum("weight"),
    )
    candidate_level = F.try_divide(
        budget - F.col("spent"), F.col("all_weight") - F.col("served")
    )
    level = running_totals.rows.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources_df.withColumn("target", F.least(cap, level * F.col("weight")))


def pivotal_sample(
    candidates_df: DataFrame, most: int, seed: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``key`` of each candidate whose ``fraction`` is rounded up.

    Each candidate needs a positive ``size``, a ``source``, and that source's row count as ``peers``,
    which must not exceed ``most``. The last undecided candidate in a source has no other to pair
    with, so it is rounded to the nearest integer.
    """
    leaf_id = F.pmod(F.xxhash64(F.lit(seed), "key"), F.ceil(F.col("peers") / fan_in))
    sort_key = F.xxhash64("key", F.lit(seed)).alias("turn")
    entry = F.struct(
        sort_key, "key", F.col("size").cast("double").alias("size"), "fraction"
    )
    level_df = candidates_df.select(
        "source", leaf_id.alias("node"), entry.alias("entry")
    )
    selected_dfs = []
    while not selected_dfs or most > fan_in ** len(selected_dfs):
        entries = F.sort_array(F.collect_list("entry"))
        nodes_df = level_df.groupBy("source", "node").agg(entries.alias("entries"))
        nodes_df = nodes_df.select(
            "source", "node", _run_pivotal_steps(F.col("entries")).alias("outcome")
        )
        nodes_df = stage_and_release(nodes_df)
        selected_dfs.append(nodes_df.select(F.explode("outcome.winners").alias("key")))
        parent_id = F.floor(F.col("node") / fan_in).alias("node")
        level_df = nodes_df.select(
            "source", parent_id, F.col("outcome.open").alias("entry")
        )
    return union_all(
        *selected_dfs,
        level_df.where(F.col("entry.fraction") >= 0.5).select("entry.key"),
    )


@releases_stages
def _build_mix_plan(
    corpus: Corpus,
    weights: DataFrame | Mapping[str | None, float],
    share: float,
    max_copies: int,
    seed: int,
    text_col: str,
    source_col: str,
) -> DataFrame:
    word_count = F.regexp_count(clean_text_column(text_col), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    sizes_df = stage_and_release(
        corpus.select(source=_source_join_key(F.col(source_col)), size=word_count)
    )
    aggregates = F.sum("size").alias("source_size"), F.count("*").alias("peers")
    sources_df = stage_and_release(
        _with_weights(sizes_df.groupBy("source").agg(*aggregates), weights)
    )
    max_source_rows = sources_df.agg(F.max("peers")).first()[0] or 0
    targets_df = compute_source_targets(sources_df, share, max_copies)
    rates_df = sizes_df.join(
        broadcast_if_small(targets_df, F.octet_length("source")), "source"
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    rates_df = rates_df.withColumns(
        {"whole": F.floor(rate), "fraction": rate - F.floor(rate)}
    )
    selected_df = pivotal_sample(
        rates_df.where(F.col("fraction") > 0), max_source_rows, seed
    )
    rounded_df = rates_df.join(selected_df.withColumn("extra", F.lit(1)), "key", "left")
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int")
    return stage_and_release(
        rounded_df.withColumn("copies", copies).select("key", *_PLAN_COLUMNS)
    )


def _source_join_key(source: Column) -> Column:
    """Encode a source name as a non-null join key, so that null sources also match."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _with_weights(
    sources_df: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = F.arrays_zip(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        weights = sources_df.sparkSession.range(1).select(
            F.inline(pairs).alias("source", "weight")
        )
    source_weights = weights.groupBy(_source_join_key(F.col("source")).alias("source"))
    source_weights = source_weights.agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weighted_df = sources_df.join(source_weights, "source", "left")
    return weighted_df.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _run_pivotal_steps(entries: Column) -> Column:
    """Reduce a node's entries to one undecided entry (``open``) and the selected keys (``winners``)."""

    def pivotal_step(state: Column, incoming: Column) -> Column:
        current = state["open"]
        mass = (
            current["fraction"] * current["size"]
            + incoming["fraction"] * incoming["size"]
        )
        # The current entry gets its minimum or maximum feasible mass, with odds that preserve its mean.
        min_mass = F.greatest(mass - incoming["size"], F.lit(0.0))
        max_mass = F.least(mass, current["size"])
        uniform = (
            F.shiftrightunsigned(F.xxhash64(current["turn"], incoming["turn"]), 11)
            / 2.0**53
        )
        current_gains = (
            min_mass + uniform * (max_mass - min_mass)
            < current["fraction"] * current["size"]
        )

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            recipient_selected = make_state(
                donor.withField("fraction", (mass - recipient["size"]) / donor["size"]),
                F.array_append(state["winners"], recipient["key"]),
            )
            donor_rejected = make_state(
                recipient.withField("fraction", mass / recipient["size"]),
                state["winners"],
            )
            return F.when(mass >= recipient["size"], recipient_selected).otherwise(
                donor_rejected
            )

        return F.when(current_gains, transfer_mass(current, incoming)).otherwise(
            transfer_mass(incoming, current)
        )

    def make_state(undecided: Column, selected_keys: Column) -> Column:
        return F.struct(undecided.alias("open"), selected_keys.alias("winners"))

    initial_state = make_state(F.get(entries, 0), F.array().cast("array<long>"))
    return F.aggregate(
        F.slice(entries, 2, F.size(entries)), initial_state, pivotal_step
    )
