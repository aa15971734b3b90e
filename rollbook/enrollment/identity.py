"""Entity resolution for district names and ids: directory, backfill, county crosswalk and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.rules import get_extra_county_systems
from rollbook.functions.numbers import total
from rollbook.functions.text import parent_key, replace_first
from rollbook.operators.columns import aggregate, project
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize

NAME_KEY = ("state_id", "name")
DISTRICT_KEY = ("state_id", "district_id")
NAME_ID_KEY = (*NAME_KEY, "district_id")

COUNTY_SUFFIX = " county"
HAS_ID = "district_id IS NOT NULL"
LACKS_ID = "district_id IS NULL"
IS_COUNTY_SYSTEM = "endswith(district_id, '0')"


class AmbiguousNameError(ValueError):
    """Raised when backfilling would duplicate rows because a name maps to multiple ids."""


def directory(districts: DataFrame) -> DataFrame:
    """Return the distinct name-id pairs per state, with the range and count of years in which each appears."""
    years = aggregate(
        districts.filter(HAS_ID).groupBy(*NAME_ID_KEY), years="collect_set(school_year)"
    )
    return project(
        years,
        *NAME_ID_KEY,
        first_year="array_min(years)",
        last_year="array_max(years)",
        n_years="bigint(size(years))",
    )


def get_name_id_pairs(districts: DataFrame) -> DataFrame:
    """Return the distinct name-id pairs per state."""
    return districts.filter(HAS_ID).selectExpr(*NAME_ID_KEY).distinct()


def fill_ids(rows_without_id: DataFrame, name_id_pairs: DataFrame) -> DataFrame:
    """Look up missing ids by name in ``name_id_pairs``, emitting one row per match and keeping unmatched rows."""
    filled = lookup_join(
        rows_without_id.drop("district_id"),
        name_id_pairs.selectExpr(*NAME_ID_KEY),
        NAME_KEY,
        "left",
    )
    return project(filled, "*", backfilled=HAS_ID)


def backfill_ids(
    districts: DataFrame,
    name_id_pairs: DataFrame | None = None,
    on_ambiguous: str = "repeat",
) -> DataFrame:
    """Fill missing ids from any year, earlier or later, in which the same name has an id.

    ``name_id_pairs`` defaults to the pairs in ``districts``. A name with multiple ids produces one row per id,
    or raises ``AmbiguousNameError`` if ``on_ambiguous`` is 'error'.
    """
    if on_ambiguous not in ("repeat", "error"):
        raise ValueError(f"on_ambiguous is 'repeat' or 'error', not {on_ambiguous!r}")
    if on_ambiguous == "error" and (
        conflict := find_ambiguous_names(districts).filter("extra_rows > 0").first()
    ):
        raise AmbiguousNameError(
            f"{conflict.name!r} has {conflict.n_ids} ids in state {conflict.state_id}"
        )
    rows_with_id = project(districts.filter(HAS_ID), "*", backfilled="false")
    return rows_with_id.unionByName(
        fill_ids(
            districts.filter(LACKS_ID),
            get_name_id_pairs(districts) if name_id_pairs is None else name_id_pairs,
        )
    )


def get_county_systems(districts: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Return the names and ids of county school systems, unioned with the manually maintained entries."""
    return (
        districts.filter(IS_COUNTY_SYSTEM)
        .selectExpr(*NAME_ID_KEY)
        .unionByName(get_extra_county_systems(key_rules))
    )


def get_known_counties(districts: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Return the crosswalk's county keys, without names. The result may contain duplicates."""
    return project(
        get_county_systems(districts, key_rules),
        "state_id",
        county_id=parent_key("district_id"),
    )


def crosswalk(districts: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Map county names to county ids, keeping every spelling as an alias."""
    return project(
        get_county_systems(districts, key_rules),
        "state_id",
        county=replace_first("name", COUNTY_SUFFIX),
        county_id=parent_key("district_id"),
    ).distinct()


def find_ambiguous_names(districts: DataFrame) -> DataFrame:
    """Find names with multiple ids, with the extra rows and ADM that backfilling them would add."""
    per_id = aggregate(
        districts.groupBy(*NAME_ID_KEY), n_rows="count(*)", adm="sum(adm_tot)"
    )
    per_name = aggregate(
        per_id.groupBy(*NAME_KEY),
        district_ids="sort_array(collect_list(district_id))",
        n_ids="count(district_id)",
        n_rows_without_id=total("n_rows", where=LACKS_ID),
        adm_without_id=total("adm", where=LACKS_ID),
    )
    return project(
        per_name.filter("n_ids > 1"),
        *NAME_KEY,
        "district_ids",
        "n_ids",
        "n_rows_without_id",
        extra_rows="n_rows_without_id * (n_ids - 1)",
        extra_adm="adm_without_id * (n_ids - 1)",
    )


def assign_lineage_ids(entries: DataFrame) -> DataFrame:
    """Assign one stable ``lineage_id`` to directory entries connected by shared names or ids.

    Each name is represented by its minimum id. Only names with multiple ids then produce edges, so connected
    components runs on a small fraction of the directory.
    """
    min_ids = aggregate(entries.groupBy(*NAME_KEY), node="min(district_id)")
    with_node = materialize(lookup_join(entries, min_ids, NAME_KEY))
    edges = project(
        with_node.filter("district_id != node"),
        "state_id",
        "node",
        neighbour="district_id",
    )
    components = connected_components(edges, ["state_id"])
    with_lineage = project(
        lookup_join(with_node, components, ["state_id", "node"], "left"),
        "*",
        lineage_id="coalesce(root, node)",
    )
    lineage_stats = aggregate(
        with_lineage.groupBy("state_id", "lineage_id"),
        n_ids="count(DISTINCT district_id)",
        n_names="count_if(district_id = node)",
        first_year="min(first_year)",
        last_year="max(last_year)",
    )
    with_stats = lookup_join(
        with_lineage.selectExpr(*NAME_ID_KEY, "lineage_id"),
        lineage_stats,
        ["state_id", "lineage_id"],
    )
    return with_stats.selectExpr(
        *NAME_ID_KEY, "lineage_id", "n_ids", "n_names", "first_year", "last_year"
    )
