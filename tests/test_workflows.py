"""Tests for raw file ingestion and the end-to-end study, including reruns and interruptions."""

import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stargauge.cli import main
from stargauge.functions.metrics import rmse
from stargauge.plans import ingest
from stargauge.plans.ingest_sql import READ_MOVIES, READ_RATINGS
from tests.helpers import assert_rows_equal, assert_valid_split, run_sql


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_load_dataset_joins_and_splits_all_valid_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loaded_df = ingest.load_dataset(spark, data_dir)
    join_query = f"FROM ({READ_RATINGS}) LEFT JOIN ({READ_MOVIES}) USING (item_id)"
    columns, expected = run_sql(data_dir, join_query)
    assert_rows_equal(loaded_df.select(columns), expected)
    assert_valid_split(loaded_df.collect(), "validation")


def test_cli_reports_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        main(["run", "item_catalog", "anywhere", "--set", "k=3"])
    assert "item_catalog takes no k" in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == sorted(
        listed_jobs
    )
