"""Exact deduplication, either within a corpus or of new documents against previously kept ones.

Each text's digest is looked up in the history index. Hits are grouped with the indexed document,
and misses are grouped by digest. A digest match alone never marks a document as a duplicate: its
text is also compared byte for byte with that of the retained document.

Duplicates are combined map-side before any shuffle, so a very common text is not a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import Corpus, stage_and_release
from tallyard.llm.digest_index import DigestIndex, normalize_text
from tallyard.primitives.keyed import broadcast_if_small, join_lookup
from tallyard.sources.scratch import releases_stages

# Estimated bytes that a digest and an id add to each row of a broadcast table.
_CLAIM_BYTES = 64


def exact_groups(
    docs: DataFrame,
    index: DigestIndex | None = None,
    history: DataFrame | None = None,
    *,
    index_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group exact duplicates, adding ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    By default, documents are deduplicated against each other, ignoring ASCII case, and the largest
    id in each group is kept. Given the ``index`` of an earlier version of the table, previously
    kept documents are still kept. If the index covers another table, pass it as ``history``: a
    document whose text occurs there is not kept, and its ``keep_id`` refers to that table.
    ``group_size`` counts rows of ``docs``. If an index has to be built, it is written to
    ``index_dir`` when given.

    Null text is treated as empty. A row with a null id is kept only if no row with the same text
    has an id, and only one of several identical rows is kept.
    See :mod:`tallyard.llm` for the handling of long texts, column name conflicts and empty tables.
    """

    def build_output_columns(member: Column) -> dict[str, Column]:
        group_columns = {
            name: member[name] for name in ("keep_id", "group_size", "kept")
        }
        return group_columns | {"text_sha256": F.lower(F.hex(member["digest"]))}

    corpus = Corpus.of(docs, id_col)
    members_df = _members(corpus, index, history, id_col, text_col, index_dir)
    return corpus.annotated(members_df, build_output_columns)


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    history: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only the documents that :func:`exact_groups` marks as ``kept``."""
    corpus = Corpus.of(docs, id_col)
    members_df = _members(corpus, index, history, id_col, text_col)
    return corpus.without(members_df.where(~F.col("kept")))


@releases_stages
def _members(
    corpus: Corpus,
    index: DigestIndex | None,
    history: DataFrame | None,
    id_col: str,
    text_col: str,
    index_dir: str | None = None,
) -> DataFrame:
    if index is None and history is not None:
        index = DigestIndex.build(history, index_dir, id_col=id_col, text_col=text_col)
    fold_case = index is None or index.fold_case
    text = normalize_text(text_col, fold_case)
    hashed_df = stage_and_release(
        corpus.select(id=F.col(id_col), digest=DigestIndex.digest_of(text))
    )
    index = index or DigestIndex.of_digests(hashed_df, index_dir, fold_case)
    lookup_df = stage_and_release(index.look_up(hashed_df))
    members_df = _assign_groups(lookup_df, F.col("digest"), history is None)

    # Verify each candidate duplicate's claim: its text must equal that of the retained document.
    candidates_df = members_df.where(~F.col("kept") | (F.col("group_size") > 1))
    claims_df = corpus.select(text=text).join(
        broadcast_if_small(candidates_df, _CLAIM_BYTES), "key"
    )
    claims_df = claims_df.select(
        "key", "kept", F.struct("keep_id", "digest", "text").alias("claim")
    )
    unmatched_df = (
        claims_df.groupBy("claim")
        .agg(F.bool_or("kept").alias("kept"))
        .where(~F.col("kept"))
    )
    if history is not None:
        originals_df = _lookup_historical_claims(
            history.select(id_col, text).toDF("id", "text"), candidates_df
        )
        unmatched_df = unmatched_df.join(originals_df, "claim", "left_anti")
    unmatched_df = stage_and_release(unmatched_df)
    if unmatched_df.isEmpty():
        return members_df

    # A mismatch means a hash collision or a stale locator. Regroup these few rows by full text.
    mismatches_df = claims_df.join(unmatched_df, "claim", "left_semi").select(
        "key", "claim.text"
    )
    variants_df = mismatches_df.groupBy("text").agg(F.max("key").alias("variant"))
    lookup_df = lookup_df.join(
        join_lookup(mismatches_df, variants_df, ["text"]).select("key", "variant"),
        "key",
        "left",
    )
    lookup_df = lookup_df.withColumn(
        "known", F.col("known") & F.col("variant").isNull()
    )
    return _assign_groups(
        stage_and_release(lookup_df), F.struct("digest", "variant"), history is None
    )


def _assign_groups(
    lookup_df: DataFrame, group_key: Column, is_self_dedup: bool
) -> DataFrame:
    """Assign duplicate groups, keeping the indexed id for index hits and otherwise the largest."""
    is_known = F.col("known")
    keyed_df = lookup_df.withColumn("group", group_key)
    can_keep = ~is_known | (
        F.lit(is_self_dedup) & F.col("id").eqNullSafe(F.col("locator"))
    )
    groups_df = keyed_df.groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.max(F.when(is_known, F.col("locator")).otherwise(F.col("id"))).alias(
            "keep_id"
        ),
        F.max(F.when(can_keep & F.col("id").isNotNull(), F.col("key"))).alias(
            "last_with_id"
        ),
        F.max(F.when(can_keep, F.col("key"))).alias("last"),
    )
    is_kept = F.col("key").eqNullSafe(F.coalesce("last_with_id", "last")).alias("kept")
    members_df = join_lookup(keyed_df, groups_df, ["group"]).select(
        "key", "digest", "keep_id", "group_size", is_kept
    )
    return stage_and_release(members_df)


def _lookup_historical_claims(history: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the actual ``claim`` (id, digest, text) of each referenced historical document."""
    keep_ids_df = stage_and_release(members_df.select("keep_id").distinct())
    join_condition = F.col("id").eqNullSafe(F.col("keep_id"))
    referenced_df = history.join(
        broadcast_if_small(keep_ids_df, _CLAIM_BYTES), join_condition, "left_semi"
    )
    digest = DigestIndex.digest_of(F.col("text")).alias("digest")
    deduped_df = referenced_df.groupBy(F.col("id").alias("keep_id"), digest).agg(
        F.max("text").alias("text")
    )
    return deduped_df.select(F.struct("*").alias("claim"))
