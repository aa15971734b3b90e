"""Tests for table storage, input schema validation and the shared folder."""

import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rollbook.operators.screening import ValidationResult
from rollbook.session import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from rollbook.sources.inputs import InputError, InputTables
from rollbook.sources.tables import BUCKETS_SETTING, OutputTables, Table
from tests.comparing import assert_rows, get_executed_plan, session_settings


def make_key_value_df(spark, **values):
    return spark.createDataFrame(
        list(values.items()), "key string, value int"
    ).coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    Table(spark, tmp_path).replace(make_key_value_df(spark, a=1))
    with pytest.raises(PySparkException):
        Table(spark, tmp_path).replace(
            make_key_value_df(spark, b=2).filter("raise_error('stopped') IS NULL")
        )
    make_key_value_df(spark, c=3).write.parquet(
        str(tmp_path / "_versions" / "commit=7")
    )
    assert_rows(Table(spark, tmp_path).read(), [("a", 1)])

    table = Table(spark, tmp_path).replace(make_key_value_df(spark, d=4))
    assert_rows(table.read(), [("d", 4)])
    assert {f"{tmp_path}/_versions/commit={version}" for version in (1, 7)} <= set(
        table.commits.superseded()
    )
    assert all(Path(folder).exists() for folder in table.commits.superseded())


def test_upsert_inserts_updates_deletes_and_preserves_quarantine(spark, tmp_path):
    initial_df = make_key_value_df(spark, a=1, b=1, c=1, bad=0).selectExpr(
        "*", "IF(value = 0, 'zero', NULL) AS reason"
    )
    table = Table(spark, tmp_path, key=["key"]).replace(
        ValidationResult(initial_df, ["key", "value"], ["key"])
    )
    table.upsert(
        make_key_value_df(spark, b=2, d=2), deletes=make_key_value_df(spark, a=0, b=0)
    )
    assert_rows(table.read(), [("b", 2), ("c", 1), ("d", 2)])
    table.upsert(make_key_value_df(spark, a=3), deletes=make_key_value_df(spark, d=0))
    assert_rows(Table(spark, tmp_path).read(), [("a", 3), ("b", 2), ("c", 1)])

    table.upsert(make_key_value_df(spark, c=4)).upsert(
        make_key_value_df(spark), label="last"
    ).current_folder()
    reopened = Table(spark, tmp_path)
    assert (reopened.label, len(reopened.commits.superseded())) == ("last", 5)
    assert_rows(reopened.read(), [("a", 3), ("b", 2), ("c", 4)])
    assert_rows(reopened.quarantine(), [("bad", "zero")])


@pytest.mark.parametrize("write", [Table.append, Table.upsert])
def test_single_row_write_touches_one_bucket_and_read_is_scan_only(
    spark, tmp_path, write
):
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    with session_settings(spark, {BUCKETS_SETTING: 20}):
        table = Table(spark, tmp_path, key=["key"]).replace(large_df)
    for i in range(1, 4):
        write(table, make_key_value_df(spark, **{f"new {i}": i}))
    assert [
        len(list(Path(table.commits.path(n)).glob("key_bucket=*"))) for n in range(1, 5)
    ] == [20, 1, 1, 1]
    assert not re.search("Join|Window|Exchange", get_executed_plan(table.read()))
    assert_rows(table.read().selectExpr("count(*)", "sum(value)"), [(20_003, 6)])


def test_direct_parquet_read_returns_current_snapshot_and_fails_on_table_root(
    spark, tmp_path
):
    table = Table(spark, tmp_path, key=["key"], partition_by=["value"])
    for value in (1, 2):
        df = make_key_value_df(spark, a=value, b=value, bad=0).selectExpr(
            "*", "IF(value = 0, 'zero', NULL) AS reason"
        )
        table.replace(ValidationResult(df, ["key", "value"], ["key"]))
    folder = table.upsert(make_key_value_df(spark, b=3)).current_folder()
    assert_rows(spark.read.parquet(folder).select("key", "value"), [("a", 2), ("b", 3)])
    assert sorted(pq.read_table(folder)["key"].to_pylist()) == ["a", "b"]
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"], bucket_by=["key"]).replace(
        make_key_value_df(spark, **dict.fromkeys("abcdefgh", 1))
    )
    table.upsert(make_key_value_df(spark, **dict.fromkeys("abcdefgh", 2)))
    unrelated_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "a" not in pq.read_table(path)["key"].to_pylist()
    ]
    for path in unrelated_files:
        path.write_text("corrupted for the test")
    assert unrelated_files
    assert_rows(table.read_for(make_key_value_df(spark, a=0)), [("a", 2)])


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by=["key"]).replace(
        make_key_value_df(spark)
    )
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert_rows(
        table.append(make_key_value_df(spark, a=1))
        .append(make_key_value_df(spark, a=2))
        .read(),
        [("a", 1), ("a", 2)],
    )


def test_input_validation_reports_all_errors_at_once(spark, tmp_path):
    spark.sql("SELECT 'one' AS rule_id, 1L AS state_id").write.parquet(
        str(tmp_path / "key_rules.parquet")
    )
    with pytest.raises(
        InputError,
        match="rule_id is string, expected bigint.*kind is absent.*sheet_rows cannot be read",
    ):
        InputTables(spark, tmp_path).check("key_rules", "sheet_rows")


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    folder = spark.conf.get(SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(folder).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(folder).glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert OutputTables(spark).folder.startswith(folder)


def test_cluster_requires_shared_folder():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)
