"""Tests for listing and running jobs by name from the CLI."""

import pytest

from tallyhouse.__main__ import main
from tallyhouse.feeds import PRICES
from tests.builders import record, values, write_data


def test_list_prints_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["portfolio_valuation"].startswith("What each account holds")
    assert "stream_latest_prices" in descriptions


def test_run_prints_report_or_writes_parquet(spark, tmp_path, capsys):
    data_dir = write_data(tmp_path, {PRICES: [record(PRICES)]})
    output_dir = str(tmp_path / "output")
    main(["run", "latest_prices", "--data", data_dir])
    assert "S1" in capsys.readouterr().out
    main(["run", "latest_prices", "--data", data_dir, "--output", output_dir])
    assert values(spark.read.parquet(output_dir), "security_id") == ["S1"]


def test_as_of_option_is_accepted_only_by_dated_reports(spark, tmp_path, capsys):
    data_dir = write_data(tmp_path, {PRICES: [record(PRICES)]})
    main(["run", "suspect_prices", "--data", data_dir, "--as-of", "2024-03-01"])
    assert "FUTURE_DATED" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "latest_prices", "--data", data_dir, "--as-of", "2024-03-01"])
