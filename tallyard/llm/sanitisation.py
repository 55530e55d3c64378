"""Redaction of personal data and of the terms that could be used to re-identify it.

Uses the disclosure measure from Sánchez and Batet, "C-sanitized" (2016). An entity has information
content ``-log p(entity)``, of which a term discloses ``log p(entity | term) - log p(entity)``, their
pointwise mutual information. Probabilities are document frequencies over the whole corpus, and a
term co-occurs with an entity if both appear in the same text, at any distance. For example, a
surname that only appears in messages from one address is masked at every occurrence.

Texts without entities can only lower a term's disclosure. Candidate terms are therefore taken from
the texts with entities, and a single pass over the full corpus both counts the candidates and finds
the texts that contain them.

Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import build_struct
from tallyard.llm.corpus import Corpus, stage_and_release, clean_text_column
from tallyard.llm.expressions import let, binary_search
from tallyard.llm.personal_data import (
    DETECTORS,
    SECRET_DETECTOR,
    Detector,
    build_labelled_span,
    detect_entities,
)
from tallyard.llm.spans import running_max_end, find_match_spans, mask_spans
from tallyard.primitives.keyed import broadcast_if_small, split_by_bloom_filter
from tallyard.sources.scratch import releases_stages

TERM_KIND = "term"
REDACTION_MASK = "[REDACTED]"

# With very many candidate terms, Bloom filter false positives let other terms into the shuffle. An
# anti-join against a bounded list of common, safe terms removes most of those rows first.
_MAX_COMMON_TERMS = 100_000
_MAX_COMMON_TERM_BYTES = 32

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}++"
_STEM_MARKER = "*"


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities to protect and how much a term may disclose about them.

    A term is masked if it discloses at least the fraction ``max_disclosure`` of any entity's
    information. It is generalised to its first ``stem_length`` characters if that stem discloses
    less than ``max_stem_disclosure``, and fully redacted otherwise.

    Distance within a text is ignored. A term must co-occur with the entity in at least
    ``min_texts`` distinct texts, because a single text cannot distinguish a name from a rare word
    that appears by chance. With ``min_texts=1``, a text containing a unique entity has all of its
    unique words masked.
    """

    detectors: Sequence[Detector] = (*DETECTORS, SECRET_DETECTOR)
    max_disclosure: float = 0.98
    max_stem_disclosure: float = 0.5
    stem_length: int = 3
    min_texts: int = 2

    def stem_of(self, term: Column) -> Column:
        """Return the term's generalised form. The ``*`` suffix prevents collisions with real terms."""
        return F.concat(F.substring(term, 1, self.stem_length), F.lit(_STEM_MARKER))


@dataclass(frozen=True)
class EntityTermStats:
    """Statistics computed from the texts that contain an entity (``seen``).

    ``vocabulary`` holds document frequencies within those texts only. ``suspects`` holds the
    candidate terms that reach the disclosure threshold on those frequencies, with the co-occurrence
    count (``together``) and the entity's document frequency (``entity_docs``).
    """

    corpus_size: int
    seen: DataFrame
    cohorts: DataFrame
    vocabulary: DataFrame
    suspects: DataFrame


@releases_stages
def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the ``spans`` to mask, as (kind, start, end, mask), and the ``sanitised_text``.

    Every entity produces a span masked with its kind. Disclosing terms produce spans of kind
    ``term``, unless they fall inside an entity. Spans are sorted by start, then by detector order.
    A null text has no spans and stays null. Exact duplicates count as one text towards
    ``min_texts``. See :mod:`tallyard.llm` for the handling of long texts, duplicate rows, column
    name conflicts and empty tables.
    """
    corpus = Corpus.of(docs, id_col)
    text = clean_text_column(text_col)
    texts = corpus.select(text=text)
    stats = _compute_entity_term_stats(texts, policy)
    doc_terms = compute_term_frequencies(texts, policy, stats)
    vocabulary = stage_and_release(
        doc_terms.groupBy("term").agg(F.sum("term_docs").alias("term_docs"))
    )
    disclosing_terms = find_disclosing_terms(texts, vocabulary, policy, stats)
    disclosing_terms = stage_and_release(disclosing_terms.drop("disclosure"))
    doc_terms = doc_terms.join(
        broadcast_if_small(disclosing_terms, 2 * F.octet_length("term")), "term"
    )
    masks = F.sort_array(F.collect_list(F.struct("term", "mask")))
    masks_per_doc = stage_and_release(
        doc_terms.groupBy("key").agg(masks.alias("masks"))
    )
    annotated_df = corpus.annotated(
        broadcast_if_small(masks_per_doc, 2 * F.octet_length(F.to_json("masks"))),
        lambda row: {"spans": _build_redaction_spans(text, row["masks"], policy)},
    )
    masked_text = F.when(F.col(text_col).isNotNull(), mask_spans(text, F.col("spans")))
    return annotated_df.withColumn("sanitised_text", masked_text)


def compute_term_frequencies(
    texts: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    stats: EntityTermStats | None = None,
) -> DataFrame:
    """Compute the document frequency (``term_docs``) of each lowercased term and stem in ``text``.

    If ``stats`` is given, only its candidate terms and their stems are guaranteed to be included.
    Each term then has one row per ``key`` that contains it, while each stem still has a single row.
    """

    def append_stems(terms: Column) -> Column:
        return F.concat(terms, _distinct_stems(terms, policy))

    term, group_cols = F.col("term"), ["term"]
    doc_terms = texts.withColumn(
        "term", F.explode(let(_distinct_terms(F.col("text")), append_stems))
    )
    if stats:
        hashes = F.array(F.xxhash64(term), F.xxhash64(policy.stem_of(term)))
        candidate_hashes = stats.suspects.select(F.explode(hashes).alias("hash"))
        doc_terms, _ = split_by_bloom_filter(
            doc_terms.withColumn("hash", F.xxhash64(term)), candidate_hashes
        )
        safe_terms = _get_common_safe_terms(stats.vocabulary, stats.suspects)
        doc_terms = doc_terms.join(F.broadcast(safe_terms), "term", "left_anti")
        group_cols.append(
            F.when(~term.endswith(_STEM_MARKER), F.col("key")).alias("key")
        )
    return stage_and_release(
        doc_terms.groupBy(*group_cols).agg(F.count("*").alias("term_docs"))
    )


def find_disclosing_terms(
    texts: DataFrame,
    vocabulary: DataFrame,
    policy: RedactionPolicy,
    stats: EntityTermStats | None = None,
) -> DataFrame:
    """Return each ``term`` that reaches the threshold, with its maximum ``disclosure`` and ``mask``.

    Terms that only occur inside entities are omitted, since they are masked with the entity.
    ``stats`` is computed from ``texts`` if not provided.
    """
    stats = stats or _compute_entity_term_stats(texts, policy)
    corpus_size = stats.corpus_size
    entity_texts = stats.seen
    cohorts = stats.cohorts
    stem = policy.stem_of(F.col("term")).alias("stem")

    pairs = broadcast_if_small(stats.suspects, F.octet_length("term")).join(
        vocabulary, "term"
    )
    pairs = pairs.withColumn(
        "disclosure", _disclosure_score("together", "term_docs", corpus_size)
    )
    pairs = pairs.where(F.col("disclosure") >= policy.max_disclosure)
    disclosing_terms = pairs.groupBy("term", "term_docs", stem).agg(
        F.max("disclosure").alias("disclosure")
    )
    enclosed_terms = entity_texts.select(
        "copies", F.explode("enclosed").alias("term")
    ).groupBy("term")
    enclosed_terms = enclosed_terms.agg(F.sum("copies").alias("term_docs"))
    disclosing_terms = stage_and_release(
        disclosing_terms.join(enclosed_terms, ["term", "term_docs"], "left_anti")
    )

    stem_counts = vocabulary.toDF("stem", "stem_docs").join(
        disclosing_terms.select("stem").distinct(), "stem"
    )
    stem_counts = broadcast_if_small(
        stage_and_release(stem_counts), F.octet_length("stem")
    )
    exploded_stem = F.explode(_distinct_stems(F.col("terms"), policy)).alias("stem")
    stems = entity_texts.select("digest", exploded_stem).join(stem_counts, "stem")
    stems = _find_disclosing_pairs(
        stems, "stem", cohorts, corpus_size, policy.max_stem_disclosure
    )
    stems = stage_and_release(
        stems.select("stem", F.lit(True).alias("telling")).distinct()
    )
    disclosing_terms = disclosing_terms.join(
        broadcast_if_small(stems, F.octet_length("stem")), "stem", "left"
    )
    is_safe_stem = F.col("telling").isNull()
    stem_mask = F.when(
        is_safe_stem & (F.length("term") > policy.stem_length), F.col("stem")
    )
    return disclosing_terms.select(
        "term", "disclosure", stem_mask.otherwise(REDACTION_MASK).alias("mask")
    )


def _compute_entity_term_stats(
    texts: DataFrame, policy: RedactionPolicy
) -> EntityTermStats:
    corpus_size = texts.count()
    entity_texts = _find_texts_with_entities(texts, policy)
    cohorts = _build_entity_cohorts(entity_texts)
    doc_terms = entity_texts.select(
        "digest", "copies", F.explode("terms").alias("term")
    )
    vocabulary = doc_terms.groupBy("term").agg(F.sum("copies").alias("term_docs"))
    vocabulary = stage_and_release(
        vocabulary.where(F.col("term_docs") >= policy.min_texts)
    )

    terms = _with_frequencies(doc_terms.drop("copies"), vocabulary)
    pairs = _find_disclosing_pairs(
        terms, "term", cohorts, corpus_size, policy.max_disclosure
    )
    pairs = pairs.where(F.col("texts") >= policy.min_texts).groupBy(
        "term", "entity_docs"
    )
    candidates = stage_and_release(pairs.agg(F.max("together").alias("together")))
    return EntityTermStats(corpus_size, entity_texts, cohorts, vocabulary, candidates)


def _disclosure_score(
    cooccurrence_col: str, doc_freq_col: str, corpus_size: int
) -> Column:
    information_content = F.log(corpus_size / F.col("entity_docs"))
    # An entity that appears in every document has zero information content, so its score is null.
    return 1 + F.try_divide(
        F.log(F.col(cooccurrence_col) / F.col(doc_freq_col)), information_content
    )


def _find_disclosing_pairs(
    tokens: DataFrame,
    token_col: str,
    cohorts: DataFrame,
    corpus_size: int,
    threshold: float,
) -> DataFrame:
    """Return the (cohort, token) pairs whose disclosure reaches the threshold.

    ``tokens`` has one row per text ``digest`` and term or stem, with its document frequency. In the
    result, ``together`` counts the documents containing the pair and ``texts`` the distinct texts.
    """
    doc_freq_col = f"{token_col}_docs"

    def reaches_threshold(cooccurrence_col: str) -> Column:
        return (
            _disclosure_score(cooccurrence_col, doc_freq_col, corpus_size) >= threshold
        )

    # Prune pairs that would miss the threshold even if they occurred in all of the entity's documents.
    pairs = tokens.join(cohorts, "digest").where(reaches_threshold("entity_docs"))
    pairs = pairs.groupBy("cohort", "entity_docs", token_col, doc_freq_col)
    pairs = pairs.agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
    return pairs.where(reaches_threshold("together"))


def _with_frequencies(used: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``term_docs``, using a broadcast join for common terms to avoid hot keys."""
    common_terms = F.broadcast(stage_and_release(_get_common_terms(vocabulary)))
    rare_terms = used.join(common_terms, "term", "left_anti").join(vocabulary, "term")
    return used.join(common_terms, "term").unionByName(rare_terms)


def _get_common_terms(vocabulary: DataFrame) -> DataFrame:
    short_terms = vocabulary.where(F.octet_length("term") <= _MAX_COMMON_TERM_BYTES)
    return short_terms.orderBy(F.desc("term_docs"), "term").limit(_MAX_COMMON_TERMS)


def _get_common_safe_terms(
    vocabulary: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    return _get_common_terms(
        vocabulary.join(disclosing_terms, "term", "left_anti")
    ).select("term")


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), F.lower)
    )


def _distinct_stems(terms: Column, policy: RedactionPolicy) -> Column:
    return F.array_distinct(F.transform(terms, policy.stem_of))


def _find_texts_with_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the ``digest``, ``copies`` and ``terms`` of each distinct text that contains an entity.

    Each row also has ``entities`` (entity hashes) and ``enclosed`` (terms found only inside them).
    """

    def extract_features(entities: Column) -> Column:
        hashes = F.transform(
            entities,
            lambda entity: F.xxhash64(entity["kind"], F.lower(entity["value"])),
        )

        def build_features(terms: Column) -> Column:
            entity_terms = F.array_intersect(
                terms, _distinct_terms(F.array_join(entities["value"], " "))
            )
            blank_spans = F.transform(
                entities, lambda entity: entity.withField("mask", F.lit(" "))
            )
            enclosed_terms = F.array_except(
                entity_terms, _distinct_terms(mask_spans(text, blank_spans))
            )
            return build_struct(
                entities=F.array_distinct(hashes), terms=terms, enclosed=enclosed_terms
            )

        return F.when(
            F.size(entities) > 0, F.array(let(_distinct_terms(text), build_features))
        )

    text = F.col("text")
    entity_texts = texts.select(
        F.xxhash64(text).alias("digest"),
        F.explode_outer(
            let(detect_entities(text, policy.detectors), extract_features)
        ).alias("seen"),
    )
    entity_texts = entity_texts.where(F.col("seen").isNotNull()).groupBy("digest")
    entity_texts = entity_texts.agg(
        F.count("*").alias("copies"), F.first("seen").alias("seen")
    )
    return stage_and_release(entity_texts.select("digest", "copies", "seen.*"))


def _build_entity_cohorts(entity_texts: DataFrame) -> DataFrame:
    """Return one row per ``cohort`` and text in which it appears.

    A cohort is a group of entities that appear in exactly the same texts. They have identical
    counts, so the terms in a long address list are paired once with the cohort instead of once
    per address.
    """
    mentions = entity_texts.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    aggregates = F.bit_xor("digest").alias("cohort"), F.sum("copies").alias(
        "entity_docs"
    )
    entities = broadcast_if_small(
        stage_and_release(mentions.groupBy("entity").agg(*aggregates))
    )
    cohorts = stage_and_release(
        mentions.join(entities, "entity").drop("entity").distinct()
    )
    return broadcast_if_small(cohorts)


def _build_redaction_spans(
    text: Column, masks: Column, policy: RedactionPolicy
) -> Column:
    def to_term_span(term: Column) -> Column:
        mask = binary_search(masks, "term", F.lower(term["value"]))["mask"]
        return build_labelled_span(term, len(policy.detectors), TERM_KIND, mask)

    def drop_covered_terms(spans: Column) -> Column:
        def null_if_covered_term(span: Column, max_end: Column) -> Column:
            return F.when((span["kind"] != TERM_KIND) | (span["end"] > max_end), span)

        return F.array_compact(
            F.zip_with(spans, running_max_end(spans), null_if_covered_term)
        )

    def to_output_span(span: Column) -> Column:
        entity_mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        mask = F.when(span["kind"] == TERM_KIND, span["value"]).otherwise(entity_mask)
        return build_struct(
            kind=span["kind"], start=span["start"], end=span["end"], mask=mask
        )

    term_spans = F.filter(
        F.transform(find_match_spans(text, _TERM_PATTERN), to_term_span),
        lambda span: span["value"].isNotNull(),
    )
    term_spans = F.when(masks.isNotNull(), term_spans).otherwise(F.array())
    all_spans = F.sort_array(
        F.concat(detect_entities(text, policy.detectors), term_spans)
    )
    return F.transform(let(all_spans, drop_covered_terms), to_output_span)
