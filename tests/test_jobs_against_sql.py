"""Test each job's output against its equivalent SQL query."""

import tomllib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyard.catalog import JOBS, get_equivalent_sql
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tests.support import assert_same_rows, run_sql, get_sample_data_dir, write_tables

# The "odd" edge-case dataset exercises the large-table code paths: sliced groups and shuffle joins.
SETTINGS = {
    "sample": {},
    "odd": {MIN_SLICE_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty": {},
}
MAX_CONCURRENT_JOBS = 6
EXPECTED_SHAPES = tomllib.loads(Path(__file__).with_name("results.toml").read_text())


@pytest.fixture(scope="module")
def folders(odd_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": get_sample_data_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    spark: SparkSession, folders, request
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases up front and run them concurrently, since small jobs mostly wait."""

    def run_job(job_name: str, dataset: str) -> tuple[StructType, list]:
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        result_df = JOBS[job_name](session, folders[dataset])
        return result_df.schema, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        cases = dict.fromkeys(
            (params["name"], params["tables"]) for params in selected_params
        )
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_equivalent_sql(results, folders, name, tables):
    schema, rows = results[name, tables].result()
    if query := get_equivalent_sql(JOBS[name]):
        is_ordered = query.splitlines()[-1].startswith("ORDER BY")
        assert_same_rows(
            rows, run_sql(query, folders[tables], schema.names), is_ordered
        )


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", JOBS)
def test_result_has_declared_schema_and_unique_key(results, name, tables):
    schema, rows = results[name, tables].result()
    assert (
        schema.simpleString()
        == StructType.fromDDL(EXPECTED_SHAPES[name]["columns"]).simpleString()
    )
    assert len(
        {tuple(row[column] for column in EXPECTED_SHAPES[name]["key"]) for row in rows}
    ) == len(rows)
