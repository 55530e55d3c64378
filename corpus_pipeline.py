"""Five-stage pipeline that converts raw documents into token shards.

Each stage consumes the output of the previous one. All stages except the last return documents with
their input columns preserved, regardless of column names. Texts are never truncated, and an empty
input produces an empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm.corpus import stage_and_release
from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.jobs import (
    compute_token_checksums,
    build_cyclic_weights,
    load_default_encoder,
    read_table,
)
from tallyard.llm.language_id import filter_by_language_score, train_language_model
from tallyard.llm.mixing import mix_sources
from tallyard.llm.simhash import drop_near_duplicates
from tallyard.llm.token_shards import validate_ids, write_token_shards
from tallyard.session import build_session
from tallyard.sources.scratch import releases_stages


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop those with no dominant language.

    Null texts and texts without letters are dropped. Documents with no label or id are scored like
    any other.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates.

    The document with the smallest id is kept (nulls last). Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table under ``data_dir``.

    Rows are checked independently, even if they share an id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight.

    A null source is treated as a separate source, and duplicate rows are counted individually.
    Texts without words are dropped.
    """
    return mix_sources(docs, build_cyclic_weights(docs))


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token shards and return one row per document, read back from the shards.

    Every copy of a document is stored, with null ids last. A null text is encoded as just the
    end-of-text token. Document ids must be integers.
    """
    return compute_token_checksums(
        write_token_shards(docs, load_default_encoder(), out_dir)
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", tokenize),
]


@releases_stages
def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next has been written. Token
    shards are written to ``out_dir`` or, if it is omitted, to a scratch folder that lasts for the
    lifetime of the application. Non-integer ids are rejected before any stage runs.
    """

    @releases_stages
    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir)
        *upstream_stages, (_, stage_fn) = stages
        return stage_and_release(stage_fn(spark, run_stages(upstream_stages), sf_dir))

    validate_ids(read_table(spark, sf_dir))
    *filter_stages, (_, write_fn) = STAGES
    return write_fn(spark, run_stages(filter_stages), sf_dir, out_dir)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token shards")
    args = parser.parse_args()
    result_df = run(build_session("corpus pipeline"), args.input, args.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
