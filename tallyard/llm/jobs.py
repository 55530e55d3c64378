"""Jobs that run operators on a folder's tables. Most return a row per document or conversation."""

import zlib
from collections.abc import Iterator
from hashlib import sha256
from io import StringIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyard.llm import alignment
from tallyard.llm.array_files import resolve_output_folder
from tallyard.llm.chunk_fingerprints import add_fingerprints
from tallyard.llm.conversations import plan_repairs, repair_conversations
from tallyard.llm.corpus import stage_and_release
from tallyard.llm.decontamination import flag_contaminated
from tallyard.llm.digest_index import DigestIndex
from tallyard.llm.encoding import Encoder
from tallyard.llm.exact_dedup import drop_exact_duplicates, exact_groups
from tallyard.llm.expressions import hex_digits
from tallyard.llm.kneser_ney import score_texts, train_ngram_model
from tallyard.llm.language_id import identify_languages, train_language_model
from tallyard.llm.mixing import plan_mix
from tallyard.llm.personal_data import DETECTORS
from tallyard.llm.repeats import remove_repeats
from tallyard.llm.sanitisation import sanitise
from tallyard.llm.sharding import SlotMap, assign_shards, rebalance, record_key
from tallyard.llm.simhash import near_duplicate_groups
from tallyard.llm.token_shards import Shard, TokenShards, write_token_shards
from tallyard.llm.tokenizer_pair import TokenizerPair
from tallyard.llm.turn_decoder import BLANK, DUPLICATE, TRUNCATED, EditCosts
from tallyard.llm.words import to_utf8_bytes
from tallyard.primitives.batches import make_stateful_udf, iter_rows
from tallyard.primitives.measures import row_number
from tallyard.primitives.ordered import OrderedGroups, add_sequence_numbers
from tallyard.session import configure_session

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_TRANSCRIPT_TYPE = pa.struct({"audit": pa.string(), "repaired_sha256": pa.string()})


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Configure the session and read a Parquet table from ``data_dir``."""
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    docs = read_table(spark, data_dir).withColumn("held_out", _is_held_out(folds=4))
    model = train_language_model(docs.where(~F.col("held_out")))
    predictions_df = identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def chunk_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by its set of content-defined chunks, for containment checks."""
    return add_fingerprints(read_table(spark, data_dir)).select("doc_id", "fingerprint")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 3-word SimHash fingerprints are within a Hamming distance of 3."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir))
    return groups_df.select(
        "doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII by kind, and list the spans of PII, secrets and sensitive terms."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    pii_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin([detector.kind for detector in DETECTORS]),
    )
    return sanitise(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
        ),
        F.sha2(_format_spans(pii_spans, "kind"), 256).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
        (F.size("spans") > 0).alias("has_spans"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, shards: int = 8
) -> DataFrame:
    """Assign documents to shards balanced by byte size. ``slot`` is the position within a shard.

    Both the initial and the rebalanced slot maps are written to ``out_dir``.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = read_table(spark, data_dir).select(
        "doc_id", record_key().alias("record"), checksum
    )
    records_df = stage_and_release(docs)
    record = F.col("record")
    initial_map = SlotMap.initial(shards)
    output_uri = resolve_output_folder(spark, out_dir).uri
    initial_map.save(spark, output_uri)
    rebalance(initial_map, records_df, record).save(spark, output_uri)

    assigned_df = assign_shards(records_df, SlotMap.load(spark, output_uri), record)
    ordered_groups = OrderedGroups.of(assigned_df, ["shard"], ["doc_id", "text_crc32"])
    return ordered_groups.measured(place=row_number()).rows.select(
        "doc_id",
        "record.size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("place") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "spread",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two changed words."""
    docs = read_table(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, benchmark_df).select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        "overlap_words",
        _format_spans("overlaps", "item_id").alias("overlaps"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a trigram model, write it to ``out_dir``, and score each document with it.

    One seventh of the documents are held out of training.
    """
    docs = read_table(spark, data_dir).withColumn("held_out", _is_held_out(folds=7))
    model = train_ngram_model(docs.where(~F.col("held_out")), out_dir)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words, returning word counts and the remainder's hash."""
    deduped_df = remove_repeats(read_table(spark, data_dir))
    kept_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", kept_digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mix using :func:`build_cyclic_weights`."""
    docs = read_table(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = plan_mix(docs, build_cyclic_weights(docs))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_output(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to ``out_dir``, then read them back and checksum them."""
    return compute_token_checksums(
        write_token_shards(read_table(spark, data_dir), load_default_encoder(), out_dir)
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score its links by corpus frequency."""

    def summarize_alignment(aligned: alignment.Alignment) -> dict:
        digests = [
            sha256(text).hexdigest() if text else ""
            for text in to_utf8_bytes(aligned.as_text())
        ]
        return {**aligned.sizes(), **aligned.links(), "groups_sha256": digests}

    docs = read_table(spark, data_dir).select("doc_id", "text")
    tokenizer_pair = load_default_tokenizer_pair()
    schema = f"{alignment.SIZE_COLUMNS}, {alignment.LINK_COLUMN}, groups_sha256 string"
    aligned_df = alignment.with_alignment_columns(
        docs, tokenizer_pair, summarize_alignment, schema
    )
    aligned_df = stage_and_release(aligned_df.drop("text"))
    return alignment.score_links(aligned_df, alignment.count_links(aligned_df)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def vocabulary_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each token of the second tokenizer to the first's token that most often ends with it."""
    texts_df = read_table(spark, data_dir).select("text")
    tokenizer_pair = load_default_tokenizer_pair()
    link_args = alignment.Alignment.links, alignment.LINK_COLUMN
    link_counts = alignment.count_links(
        alignment.with_alignment_columns(texts_df, tokenizer_pair, *link_args)
    )
    return alignment.build_vocabulary_mapping(link_counts)


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fault counts and minimum-cost repair edits for each of the ``conversations``."""
    turns_df = read_table(spark, data_dir, "conversations")
    return build_repair_report(turns_df, turns_df)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of ``conversations`` after minimum-cost repair, ready for training."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group texts that are identical ignoring ASCII case, keeping the largest id in each group.

    The digest index is written to ``out_dir`` so later documents can be deduplicated against it.
    """
    groups_df = exact_groups(read_table(spark, data_dir), index_dir=out_dir)
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def new_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Deduplicate a crawl against itself and earlier crawls, and return the new documents.

    They are written to ``out_dir`` as ``documents``, along with the ``index`` for the next crawl.
    ``history_dir`` is a path or glob for the folders of previously kept documents. ``index_dir``
    holds their index, which is built from them if omitted. Ids must not be reused across crawls.
    """
    if index_dir and not history_dir:
        raise ValueError(
            "the hits of an index are checked against its history, so give both"
        )
    docs = read_table(spark, data_dir)
    output_uri = resolve_output_folder(spark, out_dir).uri
    history_df = read_table(spark, history_dir) if history_dir else docs.where("false")
    index = (
        DigestIndex.load(spark, index_dir)
        if index_dir
        else DigestIndex.build(history_df)
    )
    drop_exact_duplicates(docs, index, history_df).write.parquet(
        f"{output_uri}/documents.parquet"
    )
    new_docs = read_table(spark, output_uri)
    index.updated(new_docs, f"{output_uri}/index")
    return new_docs


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign repeating weights of 1, 2, 3 to the sources, ordered by name with nulls last."""
    sources_df = stage_and_release(docs.select("source").distinct())
    ranked_df = add_sequence_numbers(
        sources_df, "rank", [F.col("source").isNull(), "source"]
    )
    return ranked_df.select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight"))


def load_default_encoder() -> Encoder:
    """Load the word-level BPE tokenizer from ``TOKENIZER_DIR``."""
    return Encoder.from_file(TOKENIZER_FILE, EOS_TOKEN_ID, by_word=True)


def load_default_tokenizer_pair() -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from ``TOKENIZER_DIR``."""
    return TokenizerPair.from_files(*ALIGNED_TOKENIZER_FILES, by_word=True)


def compute_token_checksums(shards: TokenShards) -> DataFrame:
    """Return each stored document's offset, length, and the CRC-32 of its token ids as uint32."""

    def checksum_shard(shard: Shard) -> dict:
        ids = shard.tokens.decode().astype("<u4")
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(shard.offsets.tolist())
        ]
        return shard.documents() | {"ids_crc32": np.array(checksums, np.int64)}

    return shards.map(
        checksum_shard, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def build_repair_report(
    turns_df: DataFrame, expected_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Summarize the repairs for each ``conv_id`` in ``expected_df``, including those with no turns.

    ``audit`` holds the initial letter of each edit, and ``repaired_sha256`` is the digest of the
    repaired turns as ``role:text`` lines. Partial digests cannot be merged, so all turns of a
    conversation stream through a single task. ``gaps`` is null if it overflows a long.
    """

    def fault_indicator(fault: str) -> Column:
        return F.col("fault").eqNullSafe(fault).cast("int")

    metrics = {
        BLANK: fault_indicator(BLANK) * F.col("copies"),
        DUPLICATE: fault_indicator(DUPLICATE)
        + (1 - fault_indicator(BLANK)) * (F.col("copies") - 1),
        TRUNCATED: fault_indicator(TRUNCATED),
        "illegal": F.col("illegal"),
        "cost": F.col("cost"),
    }
    lines = F.transform(
        "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    transcript = make_stateful_udf(
        _summarize_transcripts, from_arrow_type(_TRANSCRIPT_TYPE)
    )("is_last", "edits", lines)
    summary_df = (
        plan_repairs(turns_df, costs, in_one_piece=True)
        .withColumn("transcript", transcript)
        .groupBy("conv_id")
        .agg(
            F.sum("gap").alias("gaps"),
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
            *(
                F.max(f"transcript.{name}").alias(name)
                for name in _TRANSCRIPT_TYPE.names
            ),
        )
    )
    ids_df = expected_df.select(F.col("conv_id").alias("id")).distinct()
    return ids_df.join(
        summary_df, F.col("id").eqNullSafe(F.col("conv_id")), "left"
    ).select(
        F.col("id").alias("conv_id"),
        *(
            F.coalesce(name, F.lit(0)).try_cast("long").alias(name)
            for name in ("gaps", *metrics)
        ),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias(
            "repaired_sha256"
        ),
    )


def _summarize_transcripts(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Emit each conversation's edits and digest on its last turn, and null on other turns."""
    audit = StringIO()
    digest = sha256()
    separator = ""
    for batch in batches:
        results = []
        for is_last, edits, lines in iter_rows([batch]):
            audit.write(edits)
            for line in lines:
                digest.update((separator + line).encode())
                separator = "\n"
            results.append((audit.getvalue(), digest.hexdigest()) if is_last else None)
            if is_last:
                audit = StringIO()
                digest = sha256()
                separator = ""
        yield pa.array(results, _TRANSCRIPT_TYPE)


def _format_spans(spans: Column | str, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = F.transform(
        spans,
        lambda span: F.concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the test fold. Documents with a null id never are."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
