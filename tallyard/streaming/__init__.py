"""Structured Streaming jobs that incrementally update stored tables from the feeds.

Feed data can be arbitrarily late, so no job uses a watermark to drop rows. Late rows correct the
stored tables, and results do not depend on micro-batch boundaries.

By default, a job processes all available files and returns its stored result; rerun it with the
same ``out_dir`` to ingest new files. Set ``every`` to keep it running at that trigger interval.

To deduplicate rows no matter how late they are redelivered, a job keeps every ``seq`` in Spark's
state store, which is partitioned by key and backed by disk.
"""
