"""Pipeline steps from raw sheet rows to district rows with ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import cleaning, counties, identity
from rollbook.enrollment.audits import classify_layout
from rollbook.enrollment.cleaning import (
    GRADES,
    MEASURE_CELLS,
    MEASURES,
    SHEET_ROW_KEY,
    TOTAL_ONLY,
)
from rollbook.functions.conditions import first_match
from rollbook.functions.numbers import to_whole
from rollbook.functions.text import pad_key, parent_key, replace_first
from rollbook.operators.columns import column_range, drop_columns, map_columns, project
from rollbook.operators.ordering import with_position
from rollbook.plans.study import StudyDataset
from rollbook.session import materialize


def _read_labelled_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.get_labelled_data_rows(
        StudyDataset(spark, input_dir).read("sheet_rows")
    )


def all_editions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union first editions and reissues by column name. ``edition`` is null for first editions."""
    study = StudyDataset(spark, input_dir)
    return study.read("sheet_rows").unionByName(
        study.read("sheet_reissues"), allowMissingColumns=True
    )


def row_roles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each sheet row using the cleaning rules. The first matching rule takes precedence."""
    rules = {
        "title": f"row_no <= {cleaning.TITLE_ROWS}",
        "header": f"row_no = {cleaning.HEADER_ROW}",
        "unknown_width": f"NOT {cleaning.HAS_KNOWN_WIDTH}",
        "unnamed": "name IS NULL",
        "district": cleaning.IS_DISTRICT,
    }
    rows = cleaning.with_labels(StudyDataset(spark, input_dir).read("sheet_rows"))
    return project(rows, *SHEET_ROW_KEY, role=first_match(rules, default="noise"))


def row_layouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each data row's layout, inferred from its width, and the id and name parsed with that layout."""
    return project(
        _read_labelled_rows(spark, input_dir),
        *SHEET_ROW_KEY,
        "printed_id",
        "name",
        layout=classify_layout("size(cells)"),
    )


def district_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the name of each district row, excluding totals, legends and captions."""
    return (
        _read_labelled_rows(spark, input_dir)
        .filter(cleaning.IS_DISTRICT)
        .selectExpr(*SHEET_ROW_KEY, "name")
    )


def padded_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw id with its zero-padded form."""
    padded_expr = pad_key("printed_id", cleaning.ID_WIDTH)
    return project(
        _read_labelled_rows(spark, input_dir),
        *SHEET_ROW_KEY,
        "printed_id",
        padded_id=padded_expr,
    )


def parsed_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's raw total with its parsed numeric value."""
    rows = cleaning.parse_measures(
        _read_labelled_rows(spark, input_dir).filter(cleaning.HAS_KNOWN_WIDTH),
        TOTAL_ONLY,
    )
    return project(
        rows, *SHEET_ROW_KEY, printed=MEASURE_CELLS["adm_tot"], adm_tot="adm_tot"
    )


def corrected_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each district row's id and county after applying the manual override rules."""
    study = StudyDataset(spark, input_dir)
    districts = counties.with_county(study.districts(measures=()), study.key_rules)
    return districts.selectExpr(
        *SHEET_ROW_KEY, "state_id", "name", "district_id", "county_id", "moved"
    )


def districts_without_grades(
    spark: SparkSession, input_dir: str, dropped: Sequence[str] = GRADES
) -> DataFrame:
    """Return the cleaned district rows without the grade columns, which the county averages do not use.

    Pass ``dropped`` to drop other columns instead. Dropped measures are never parsed.
    """
    districts = StudyDataset(spark, input_dir).districts(
        [measure for measure in MEASURES if measure not in dropped]
    )
    return drop_columns(districts, *(name for name in dropped if name not in MEASURES))


def districts_in_whole_pupils(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cleaned district rows with ``adm_k`` through ``adm_tot`` rounded to whole numbers."""
    districts = StudyDataset(spark, input_dir).districts(MEASURES)
    return map_columns(districts, column_range(districts, "adm_k", "adm_tot"), to_whole)


def districts_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number the district rows in state, id and year order. Null ids sort last within each state."""
    sort_columns = ["state_id", "district_id", "school_year", "office_id", "row_no"]
    rows = materialize(
        StudyDataset(spark, input_dir).districts(measures=()).selectExpr(*sort_columns)
    )
    return with_position(rows, sort_columns).selectExpr("position", *sort_columns)


def rows_without_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the district rows whose id must be backfilled from another year."""
    return (
        StudyDataset(spark, input_dir)
        .districts()
        .filter(identity.LACKS_ID)
        .drop("district_id")
    )


def name_id_pairings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct name-id pairs used for the backfill."""
    return identity.get_name_id_pairs(
        StudyDataset(spark, input_dir).districts(measures=())
    )


def looked_up_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up missing ids by name, returning one row per match. Unmatched rows are kept with a null id."""
    districts = materialize(StudyDataset(spark, input_dir).districts(measures=()))
    backfilled = identity.fill_ids(
        districts.filter(identity.LACKS_ID), identity.get_name_id_pairs(districts)
    )
    return backfilled.selectExpr(*SHEET_ROW_KEY, *identity.NAME_ID_KEY)


def own_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each district id with the county id derived from its prefix."""
    ids = (
        StudyDataset(spark, input_dir)
        .districts(measures=())
        .filter(identity.HAS_ID)
        .selectExpr(*identity.DISTRICT_KEY)
    )
    return project(ids.distinct(), "*", county_id=parent_key("district_id"))


def printed_county_systems(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the name-id pairs whose id ends in 0, which identifies a county school system."""
    return name_id_pairings(spark, input_dir).filter(identity.IS_COUNTY_SYSTEM)


def all_county_systems(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the county systems from the sheets with the manually maintained ones."""
    return identity.get_county_systems(
        name_id_pairings(spark, input_dir), StudyDataset(spark, input_dir).key_rules
    )


def bare_county_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each county system's name with the form used in reports, which omits the first ' county'."""
    return project(
        all_county_systems(spark, input_dir),
        "*",
        county=replace_first("name", identity.COUNTY_SUFFIX),
    )
