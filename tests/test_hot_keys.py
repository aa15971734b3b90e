"""Data skew tests: one district and one county repeat thousands of times, and plans cannot rely on broadcasts."""

import re

import pytest
from rollbook.enrollment.series import ROWS_PER_SHEET, pack
from rollbook.operators.ordering import with_preceding
from rollbook.plans.study import StudyDataset
from tests.building import (
    copy_delivery,
    county,
    make_district_cells,
    land,
    make_report_rows,
    make_sheet_rows,
)
from tests.comparing import get_executed_plan, session_settings

COPIES = 3 * ROWS_PER_SHEET


@pytest.fixture(scope="module")
def hot(messy, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("hot")
    copy_delivery(messy, input_dir)
    districts = [
        make_district_cells(None if n % 2 else "10", "Oak County", n % 7)
        for n in range(COPIES)
    ]
    return land(
        input_dir,
        sheet_rows=make_sheet_rows(2016, districts, state_id=9003, office_id=9105),
        report_plan=[(9_200_000, 9003, 9105, 2018, 1, 1)],
        report_rows=make_report_rows(
            9_200_000, [county("Oak", n % 11) for n in range(COPIES)]
        ),
    )


def test_skewed_district_is_packed_into_multiple_bounded_series(spark, hot):
    packed_df = pack(
        StudyDataset(spark, hot).printed_districts().where("office_id = 9105")
    )
    sizes = [len(row.years) for row in packed_df.collect()]
    assert sum(sizes) == COPIES and max(sizes) <= ROWS_PER_SHEET


def test_averages_and_comparison_stay_within_shuffle_limits(spark, hot):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        study = StudyDataset(spark, hot)
        assert get_executed_plan(study.membership.averages()).count("Exchange") <= 11
        assert get_executed_plan(study.comparison()).count("Exchange") <= 16


def test_running_aggregate_of_large_group_is_spread_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        running_count_df = with_preceding(
            spark.range(9000).selectExpr("id", "1 AS page"), ["page"], "id", "sum", "1"
        )
        actual = running_count_df.selectExpr(
            "id", "preceding", "spark_partition_id() AS task"
        ).toPandas()
    assert (
        actual.preceding.fillna(0) == actual.id
    ).all() and actual.task.value_counts().max() < 9000 / 2
