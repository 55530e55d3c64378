"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from tallyard import cli
from tallyard.catalog import JOBS
from tallyard.sources.store import Store
from tests.support import values


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    monthly_args = parse_args(
        ["monthly_report", "in", "--month", "3", "--as-of", "2026-02-01 06:00"]
    )
    assert (monthly_args.month, monthly_args.year, monthly_args.as_of) == (
        3,
        None,
        datetime(2026, 2, 1, 6),
    )
    history_args = parse_args(
        ["write_daily_history", "in", "--first-day", "2025-06-01"]
    )
    assert history_args.first_day == date(2025, 6, 1)


@pytest.mark.parametrize("name", ["low_stock_brief", "low_stock_report"])
def test_runs_job_then_prints_and_writes_result(spark, inputs, out_dir, capsys, name):
    bolts = {"res_id": 1, "name": "Bolts", "stock_level": 9, "threshold": 10}
    cli.main(
        [name, inputs(stock_resources=[bolts]), "--output", out_dir, "--percent", "95"]
    )
    assert "Bolts" in capsys.readouterr().out
    assert values(Store(spark, out_dir).read(name), "name") == ["Bolts"]
