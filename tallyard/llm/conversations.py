"""Repair chat transcripts so that user and assistant alternate after an optional system turn.

Spark sorts the turns and flags their faults. A Viterbi decoder then streams through each
conversation and picks the minimum-cost edits. It receives only role initials and faults, not text.

A conversation too large for one task is split into slices. Each slice is first decoded from every
possible start state. Chaining these small summaries gives its actual start and end states, so all
slices can be repaired in parallel with the same result as decoding the whole conversation.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyard.functions.text import build_struct
from tallyard.llm.corpus import apply_text_settings, clean_text_column
from tallyard.llm.turn_decoder import (
    BLANK,
    DELETE,
    DUPLICATE,
    EMPTY,
    INSERT,
    STATES,
    TRUNCATED,
    ViterbiDecoder,
    EditCosts,
    TurnFeatures,
    compute_boundary_states,
)
from tallyard.primitives.batches import (
    Batches,
    make_stateful_udf,
    map_batches,
    iter_rows,
)
from tallyard.primitives.keyed import join_lookup
from tallyard.primitives.measures import next_row, previous_row, row_number, running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.primitives.slicing import SLICE_COLUMN, SlicePartitioner

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_TURN_SORT_COLUMNS = ("turn", "role", "text")

# Slice boundaries use only a text prefix so that they stay small. Turns sort by the full text.
_SLICE_PREFIX_LENGTH = 32

_ROLES_TYPE = pa.list_(pa.string())
_REPAIR_TYPE = pa.struct(
    {
        "before": _ROLES_TYPE,
        "edit": pa.string(),
        "new_role": pa.string(),
        "after": _ROLES_TYPE,
        "cost": pa.int64(),
    }
)


class TurnColumns(NamedTuple):
    """Input column names."""

    conv_id: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


def plan_repairs(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    columns: TurnColumns = TurnColumns(),
    *,
    in_one_piece: bool = False,
) -> DataFrame:
    """Return one row per distinct turn, with its faults and planned edits.

    Turns sort by ``turn``, nulls first, then by role and text; ``position`` numbers them from 1.
    Rows with a null ``conv_id`` form one conversation. A null role or text is treated as empty, and
    a role is identified by its first letter. Texts of any length are compared in full. Other
    columns are dropped regardless of name, and an empty input yields an empty plan.

    A turn's ``fault`` is the first that applies: ``blank``; ``duplicate``, if its role and text
    occurred earlier; ``truncated``, if it lacks a sentence terminator. Blank and duplicate turns
    are always deleted, as are all but the first of a turn's identical ``copies``. ``illegal``
    counts the copies with an invalid role transition, and ``gap`` the turn numbers skipped before
    the turn.

    ``edits`` holds the edit codes (the initials of Keep, Rerole, Delete and Insert), ``cost`` their
    total cost, and ``repaired`` the resulting turns. Ties between equal-cost repairs of a
    conversation are broken by the lexicographic order of their edit codes.

    With ``in_one_piece``, each conversation's rows are sorted in one partition, even if sliced.
    """
    plan = _build_repair_plan(turns_df, costs, columns)
    plan_df = plan.rows
    if in_one_piece and plan.slicing.has_cuts:
        plan_df = plan_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "position"
        )
    return plan_df.select(
        *TurnColumns(),
        "position",
        "is_last",
        "copies",
        "fault",
        "illegal",
        "gap",
        "edits",
        "cost",
        "repaired",
    )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    columns: TurnColumns = TurnColumns(),
) -> DataFrame:
    """Apply the edits from :func:`plan_repairs` and renumber each conversation's turns from 0."""
    turn_offset = running_sum(F.size("repaired"), own_row=False)
    plan_df = (
        _build_repair_plan(turns_df, costs, columns).measured(earlier=turn_offset).rows
    )
    exploded_df = plan_df.select("conv_id", "earlier", F.posexplode("repaired"))
    return exploded_df.select("conv_id", F.col("earlier") + F.col("pos"), "col.*").toDF(
        *columns
    )


def _build_repair_plan(
    turns_df: DataFrame, costs: EditCosts, columns: TurnColumns
) -> OrderedGroups:
    flagged = _flag_turn_issues(_deduplicate_and_order_turns(turns_df, columns))
    partitioner = flagged.slicing
    extra_copies = F.col("copies") - 1
    marked_df = flagged.sliced.withColumn(
        "ends_slice", F.lead(F.lit(1)).over(flagged.window).isNull()
    )
    sorted_df = marked_df.sortWithinPartitions(
        *partitioner.partition_by, *_TURN_SORT_COLUMNS
    )
    boundary_states = (
        _compute_slice_boundary_states(sorted_df, partitioner, costs)
        if partitioner.has_cuts
        else {}
    )
    slice_col = F.col(SLICE_COLUMN) if partitioner.has_cuts else F.lit(0)
    sorted_df = sorted_df.withColumn(
        "repair", _decode_repairs(slice_col, boundary_states, costs)
    )

    def build_inserted_turns(side: str) -> Column:
        return F.transform(
            f"repair.{side}", lambda role: build_struct(role=role, text=F.lit(""))
        )

    def repeat_edit_code(code: str, count: Column) -> Column:
        return F.repeat(F.lit(code), count.cast("int"))

    current_turn = F.array(
        build_struct(role=F.coalesce("repair.new_role", "role"), text=F.col("text"))
    )
    retained_turn = F.when(F.col("repair.edit") != DELETE, current_turn).otherwise(
        F.array()
    )
    edits = F.concat(
        repeat_edit_code(INSERT, F.size("repair.before")),
        "repair.edit",
        repeat_edit_code(DELETE, extra_copies),
        repeat_edit_code(INSERT, F.size("repair.after")),
    )
    return OrderedGroups(sorted_df, _TURN_SORT_COLUMNS, partitioner).with_columns(
        edits=edits,
        cost=F.col("repair.cost") + extra_copies * costs.delete,
        repaired=F.concat(
            build_inserted_turns("before"), retained_turn, build_inserted_turns("after")
        ),
    )


def _deduplicate_and_order_turns(
    turns_df: DataFrame, columns: TurnColumns
) -> OrderedGroups:
    """Return distinct turns with a ``copies`` count and a cross-slice duplicate flag, ``echo``."""
    apply_text_settings(turns_df.sparkSession)
    input_df = turns_df.select(
        columns.conv_id,
        F.col(columns.turn).cast("long"),
        clean_text_column(columns.role),
        clean_text_column(columns.text),
    ).toDF(*TurnColumns())
    text_prefix = F.left("text", F.lit(_SLICE_PREFIX_LENGTH))
    input_df = input_df.withColumns({"opening": text_prefix, "echo": F.lit(False)})
    partitioner = SlicePartitioner(input_df, ["conv_id"], ["turn", "role", "opening"])
    labeled_df = partitioner.label(input_df)
    if partitioner.has_cuts:
        is_split = partitioner.in_cut_group()
        labeled_df = labeled_df.where(~is_split).unionByName(
            _flag_cross_slice_duplicates(labeled_df.where(is_split))
        )
    # Count copies after the single shuffle, unless a hot key needs map-side aggregation first.
    if not partitioner.has_crowded_place:
        labeled_df = labeled_df.repartition(*partitioner.partition_by)
    distinct_df = labeled_df.groupBy(*labeled_df.columns).agg(
        F.count("*").alias("copies")
    )
    return OrderedGroups(distinct_df, _TURN_SORT_COLUMNS, partitioner)


def _flag_cross_slice_duplicates(split_df: DataFrame) -> DataFrame:
    """Flag turns whose role and text also occur in an earlier slice of their conversation."""
    hashed_df = split_df.withColumn(
        "said", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    )
    first_slices_df = hashed_df.groupBy("said").agg(
        F.min(SLICE_COLUMN).alias("first_slice")
    )
    flagged_df = join_lookup(hashed_df, first_slices_df, ["said"]).withColumn(
        "echo", F.col(SLICE_COLUMN) > F.col("first_slice")
    )
    return flagged_df.select(*split_df.columns)


def _flag_turn_issues(turns: OrderedGroups) -> OrderedGroups:
    duplicate_window = Window.partitionBy(
        *turns.slicing.partition_by, "role", "text"
    ).orderBy("turn")
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("echo") | (F.row_number().over(duplicate_window) > 1), DUPLICATE)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    numbered_turns = turns.with_columns(
        fault=fault, initial=F.left("role", F.lit(1))
    ).measured(
        position=row_number(),
        previous=previous_row("turn", "initial"),
        following=next_row("turn"),
    )
    is_invalid_transition = ~F.concat("previous.initial", "initial").isin(
        *VALID_ROLE_TRANSITIONS
    )
    skipped_turns = F.col("turn").cast("decimal(20,0)") - F.col("previous.turn") - 1
    return numbered_turns.with_columns(
        is_last=F.col("following").isNull(),
        illegal=F.col("copies")
        - 1
        + is_invalid_transition.eqNullSafe(True).cast("int"),
        gap=F.greatest(skipped_turns, F.lit(0)),
    )


def _decode_repairs(
    slice_col: Column, boundary_states: Mapping[int, tuple[int, int]], costs: EditCosts
) -> Column:
    """Decode the repair for each sorted turn. The UDF's output may lag behind its input."""

    def decode(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        decoder = None
        for batch in batches:
            repairs = []
            for slice_id, ends_slice, *features in iter_rows([batch]):
                start_state, end_state = boundary_states.get(slice_id, (EMPTY, None))
                decoder = decoder or ViterbiDecoder(costs, start_state)
                repairs += decoder.read(TurnFeatures(*features))
                if ends_slice:
                    repairs += decoder.finish(end_state)
                    decoder = None
            if repairs:
                yield pa.array(repairs, _REPAIR_TYPE)

    return make_stateful_udf(decode, from_arrow_type(_REPAIR_TYPE))(
        slice_col, "ends_slice", *TurnFeatures._fields
    )


def _compute_slice_boundary_states(
    sorted_df: DataFrame, partitioner: SlicePartitioner, costs: EditCosts
) -> dict[int, tuple[int, int]]:
    """Return each slice's start and end state. The shuffle partitions bound the slice count."""

    def decode_from_all_states(batches: Batches) -> Batches:
        for slice_id, turns in groupby(
            iter_rows(batch.columns for batch in batches), itemgetter(0)
        ):
            decoders = [ViterbiDecoder(costs, state) for state in STATES]
            for _, *features in turns:
                for decoder in decoders:
                    decoder.read(TurnFeatures(*features))
            outcomes = [
                [list(outcome) for outcome in decoder.outcomes] for decoder in decoders
            ]
            yield pa.record_batch({"slice": [slice_id], "outcomes": [outcomes]})

    split_df = sorted_df.where(partitioner.in_cut_group()).select(
        SLICE_COLUMN, *TurnFeatures._fields
    )
    schema = "slice long, outcomes array<array<array<long>>>"
    outcomes_by_slice = dict(
        map_batches(split_df, decode_from_all_states, schema).collect()
    )
    boundary_states = {}
    for span in partitioner.spans:
        slice_ids = [slice_id for slice_id in span if slice_id in outcomes_by_slice]
        states = compute_boundary_states(
            [dict(zip(STATES, outcomes_by_slice[slice_id])) for slice_id in slice_ids]
        )
        boundary_states.update(zip(slice_ids, pairwise(states)))
    return boundary_states
