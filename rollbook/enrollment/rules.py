"""Manually maintained key overrides. When rules conflict, the lowest ``rule_id`` takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.text import quote
from rollbook.operators.columns import aggregate, project


def _resolve_rule_targets(key_rules: DataFrame, kind: str) -> DataFrame:
    rules = key_rules.filter(f"kind = {quote(kind)}")
    return aggregate(
        rules.groupBy("state_id", "lookup"), target="min_by(target, rule_id)"
    )


def get_id_overrides(key_rules: DataFrame) -> DataFrame:
    """Map district names to ids that override the ids in the source sheets."""
    return _resolve_rule_targets(key_rules, "district_id").toDF(
        "state_id", "name", "ruled_id"
    )


def get_host_counties(key_rules: DataFrame) -> DataFrame:
    """Return the host county of each district that is counted outside the county encoded in its id."""
    return _resolve_rule_targets(key_rules, "county_id").toDF(
        "state_id", "district_id", "host_county_id"
    )


def get_host_rules(key_rules: DataFrame) -> DataFrame:
    """Return the rules behind ``get_host_counties`` without deduplication, for callers that already group by district."""
    rules = key_rules.filter("kind = 'county_id'")
    return project(
        rules, "state_id", "rule_id", district_id="lookup", host_county_id="target"
    )


def get_extra_county_systems(key_rules: DataFrame) -> DataFrame:
    """Return manual crosswalk entries (county name and county system id) that no sheet contains in that form."""
    return project(
        key_rules.filter("kind = 'crosswalk'"),
        "state_id",
        name="lookup",
        district_id="target",
    )
