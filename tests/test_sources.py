"""Tests for text files, scratch storage and table recovery after interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from stargauge.session import run_concurrently
from stargauge.sources.folders import write_once
from stargauge.sources.scratch import materialize, scratch_scope, get_shared_folder
from stargauge.sources.tables import create_small_dataframe, write_table
from stargauge.sources.versioned import VersionedTable
from tests.helpers import assert_rows_equal, table

KEY_VALUE_SCHEMA = "key int, value string"


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def test_existing_output_is_never_overwritten(spark, tmp_path):
    stored_df = write_table(pairs(spark, (1, "a")), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(pairs(spark, (2, "b")), f"{tmp_path}/table")
    assert_rows_equal(stored_df, [(1, "a")])


def test_interrupted_write_retries_in_new_folder_and_preserves_partial_output(
    spark, tmp_path
):
    def write_partial_and_fail(folder):
        Path(folder).mkdir()
        (Path(folder) / "part").write_text("half")
        raise InterruptedError

    path = str(tmp_path / "stage")
    with pytest.raises(InterruptedError):
        write_once(spark, path, write_partial_and_fail)
    committed_path = write_once(spark, path, lambda folder: Path(folder).mkdir())
    assert committed_path == f"{path}.retry-1"
    assert write_once(spark, path, write_partial_and_fail) == committed_path
    assert (tmp_path / "stage" / "part").read_text() == "half"


def test_scratch_scope_uses_shared_folder_and_removes_only_its_own_tables(spark):
    outer_df = materialize(pairs(spark, (1, "a")))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        scratch_file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not scratch_file.exists()
    assert_rows_equal(outer_df, [(1, "a")])


@pytest.mark.parametrize("max_deltas", [0, 2, 32])
def test_upsert_keeps_latest_value_per_key(spark, tmp_path, max_deltas):
    versioned_table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_deltas
    )
    expected = {}
    for step in range(5):
        changes = {0: f"step {step}", step % 3 + 1: None, step + 10: "new"}
        versioned_table.upsert(pairs(spark, *changes.items()))
        expected |= changes
    assert versioned_table.version == 5
    assert_rows_equal(versioned_table.read(), expected.items())
    active_folders = {
        Path(file.removeprefix("file://")).parent
        for file in versioned_table.read().inputFiles()
    }
    assert len(active_folders) <= max_deltas + 1
    assert (
        set(map(Path, versioned_table.superseded_folders()))
        == set(tmp_path.iterdir()) - active_folders
    )


def test_small_upserts_compact_deltas_without_rewriting_snapshot(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], 3, precedence=["value"]
    )
    versioned_table.replace(
        spark.range(50_000).selectExpr("int(id) AS key", "'m' || md5(string(id)) value")
    )
    for value in "azybcxdefghi":
        versioned_table.upsert(pairs(spark, (0, value), (1, "a"), (-ord(value), value)))
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1
    assert (
        len(list(tmp_path.iterdir())) - len(versioned_table.superseded_folders()) <= 4
    )
    actual = dict(versioned_table.read().filter("key <= 1").collect())
    assert (actual[0], actual[1][0], len(actual), versioned_table.version) == (
        "z",
        "m",
        14,
        13,
    )


def test_many_single_row_upserts_do_not_rewrite_snapshot(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    versioned_table.replace(
        spark.range(50_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for step in range(100):
        versioned_table.upsert(pairs(spark, (step % 60, str(step))))
    assert (
        len(list(tmp_path.glob("*-snapshot-*"))) == 1
        and versioned_table.read().count() == 50_000
    )
    assert_rows_equal(
        versioned_table.read().filter("key < 60"),
        [(n % 60, str(n)) for n in range(40, 100)],
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert (versioned_table.version, versioned_table.read().collect()) == (0, [])
    versioned_table.replace(pairs(spark, (1, "a")))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id < 3, 'b', raise_error('stop')) value"
    )
    with pytest.raises(Exception, match="stop"):
        versioned_table.upsert(failing_df)
    assert versioned_table.version == 1
    versioned_table.upsert(pairs(spark, (2, "c")))
    assert_rows_equal(versioned_table.read(), [(1, "a"), (2, "c")])
