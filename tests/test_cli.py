from datetime import date, datetime

import pytest

from tests.support.compare import collect_multiset
from tillhouse.cli import build_parser, main
from tillhouse.functions.dates import Period
from tillhouse.model.dimensions import LEAN_HISTORY
from tillhouse.plans.incremental_load import run_incremental_load
from tillhouse.reports.films import top_categories_by_revenue


def test_cli_options_match_job_parameters():
    options = build_parser().parse_args(
        ["run_incremental_load", "in", "out", "2006-01-01T02:00", "--history", "lean"]
    )
    assert vars(options) == {
        "job": run_incremental_load,
        "source_dir": "in",
        "warehouse_dir": "out",
        "run_time": datetime(2006, 1, 1, 2),
        "history": LEAN_HISTORY,
    }


def test_help_lists_jobs():
    assert "extract_databases" in build_parser().format_help()


def test_rejects_malformed_period(capsys):
    with pytest.raises(SystemExit):
        main(["monthly_overview", "in", "--period", "2005"])
    assert "invalid period value" in capsys.readouterr().err


def test_writes_report_to_parquet(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "best")
    options = ["--period", "2005-07-01..2005-07-31", "--n", "2", "--output", output_dir]
    main(["top_categories_by_revenue", awkward_dir, *options], spark)
    expected_df = top_categories_by_revenue(
        spark, awkward_dir, period=Period.month_of(date(2005, 7, 1)), n=2
    )
    assert expected_df.count() == 2 and collect_multiset(
        spark.read.parquet(output_dir)
    ) == collect_multiset(expected_df)
