"""CLI entry point for the operator reports: ``python -m tallyard.llm JOB INPUT``."""

from tallyard.cli import main
from tallyard.llm import jobs

REPORTS = (
    jobs.language_id,
    jobs.chunk_fingerprints,
    jobs.simhash_groups,
    jobs.personal_data_spans,
    jobs.shard_assignments,
    jobs.benchmark_overlaps,
    jobs.language_model_scores,
    jobs.substring_dedup,
    jobs.source_mix,
    jobs.token_output,
    jobs.token_alignments,
    jobs.vocabulary_map,
    jobs.conversation_repairs,
    jobs.repaired_conversations,
    jobs.exact_duplicates,
    jobs.new_documents,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in REPORTS})
