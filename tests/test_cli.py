"""Tests for the command-line interface."""

import json

import pytest

from tallyhouse.catalogue import discover_jobs
from tallyhouse.cli import main
from tests.comparison import collect_as_dict
from tests.extracts import make_posting, write_extracts


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(discover_jobs())
    assert all(description.endswith(".") for _, description in lines)


def test_all_listed_attributes_are_selectable(capsys, model_of):
    main(["names"])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    attributes = sorted(
        {name for tokens in lines if tokens[0] == "attributes" for name in tokens[3:]}
    )
    assert "district" in attributes
    assert model_of().star().rows(*attributes).columns == attributes


def test_runs_report_file_as_of_given_date(spark, tmp_path):
    postings = [
        make_posting("2022-01-31", 5),
        make_posting("2022-02-28", 7),
        make_posting("2022-03-01", 100),
    ]
    source_path = write_extracts(tmp_path / "in", postings=postings)
    report_path = tmp_path / "report.json"
    closed_month_filter = ["month_state", "equals", "Stängd månad"]
    report_path.write_text(
        json.dumps(
            {"measures": ["actual"], "by": ["year"], "where": [closed_month_filter]}
        )
    )
    output_path = str(tmp_path / "out")
    options = {
        "--source": source_path,
        "--report": str(report_path),
        "--output": output_path,
    }
    main(
        ["run", "ad_hoc_report", "--today=2022-03-11", *map("=".join, options.items())]
    )
    assert collect_as_dict(spark.read.parquet(output_path)) == {2022: 12}


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "trial_balance", "--source", "in", "--target", "out"])
    assert "trial_balance takes no --target" in capsys.readouterr().err
