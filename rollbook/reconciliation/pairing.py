"""Fuzzy-match unmatched published names to unpublished counties, one to one.

Picking the best candidate for each name could assign a county twice, so each state and year is solved as a
maximum-weight bipartite matching. Equal membership and a name similarity of only 0.2 already score 0.6, so no blocking
key can find all eligible pairs. Unmatched records are therefore compared in tiles of similar membership, and edit
distance is computed only where the membership values and name lengths leave the score threshold reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.counties import COUNTY_KEY
from rollbook.functions.numbers import SIGNIFICANT_DECIMALS, to_whole
from rollbook.operators.auction import allocate
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.tiles import Tiles, partition_into_tiles, join_tiles
from rollbook.reconciliation.comparison import COUNTY_FY_KEY, COUNTY_NAME_KEY
from rollbook.reports.panel import PANEL_KEY, STATE_YEAR_KEY, deduplicate_panel
from rollbook.session import materialize

MIN_SCORE = 0.6

# Membership at or below this threshold carries no information about a county's size.
MIN_ADM = 0.501

# Each matching's total score is within this relative tolerance of the optimum.
TOLERANCE = 5e-4


def fuzzy_match_counties(
    panel: DataFrame,
    crosswalk: DataFrame,
    averages: DataFrame,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each unmatched name per state and year with its assigned ``county_id``, ``score`` and ``diff``, or nulls.

    Name similarity is ``1 - edit distance / longer length``, using each county's most similar spelling. The score is the
    mean of that similarity and the ratio of the smaller membership to the larger, or the similarity alone if either
    membership is null or at most ``MIN_ADM``. A pair must score at least ``min_score`` after rounding to six decimals.
    """
    crosswalk = materialize(crosswalk)
    published = materialize(
        lookup_join(
            deduplicate_panel(panel).select(*PANEL_KEY, "adm"),
            crosswalk,
            COUNTY_NAME_KEY,
            "left",
        )
    )
    unmatched = published.filter("county_id IS NULL").drop("county_id")
    unpublished = averages.join(
        published.select(*COUNTY_FY_KEY), list(COUNTY_FY_KEY), "left_anti"
    )
    candidates = materialize(
        lookup_join(
            unpublished,
            unmatched.select(*STATE_YEAR_KEY).distinct(),
            STATE_YEAR_KEY,
            "left_semi",
        )
    )

    spellings = lookup_join(
        candidates, crosswalk.withColumnRenamed("county", "spelling"), COUNTY_KEY
    )
    scores = score_candidate_pairs(unmatched, spellings, min_score)
    offers = project(
        scores,
        *STATE_YEAR_KEY,
        bidder="county",
        lot="county_id",
        value="score",
        supply="1",
        capacity="1",
    )
    assignments = allocate(offers, STATE_YEAR_KEY, TOLERANCE)
    pairs = project(
        assignments, *STATE_YEAR_KEY, county="bidder", county_id="lot", score="value"
    )
    return project(
        unmatched.join(
            pairs.join(candidates, list(COUNTY_FY_KEY)), list(PANEL_KEY), "left"
        ),
        *STATE_YEAR_KEY,
        "county",
        "adm",
        "county_id",
        "score",
        diff=f"adm - {to_whole('adm_calculated')}",
    )


def score_candidate_pairs(
    names: DataFrame, spellings: DataFrame, min_score: float
) -> DataFrame:
    """Return the best ``score`` for each pair of published ``county`` and ``county_id`` that reaches ``min_score``."""
    prune_threshold = f"{float(min_score)}D - 1e-{SIGNIFICANT_DECIMALS}"
    max_ratio = (
        "least(1, try_divide(own.high, their.low), try_divide(their.high, own.low))"
    )
    tile_predicate = (
        f"own.unsized OR their.unsized OR (1 + {max_ratio}) / 2 >= {prune_threshold}"
    )
    score_upper_bound = _match_score_expr("abs(length(county) - length(spelling))")
    pairs = join_tiles(
        _build_tiles("own", names, "adm", ["county"]),
        _build_tiles("their", spellings, "adm_calculated", ["county_id", "spelling"]),
        STATE_YEAR_KEY,
        tile_predicate,
        f"{score_upper_bound} >= {prune_threshold}",
    )
    scored = compute_once(
        pairs, score=_match_score_expr("levenshtein(county, spelling)")
    ).filter(f"score >= {prune_threshold}")
    best_scores = aggregate(scored.groupBy(*PANEL_KEY, "county_id"), score="max(score)")
    return best_scores.filter(
        f"round(score, {SIGNIFICANT_DECIMALS}) >= {float(min_score)}D"
    )


def _match_score_expr(edit_distance: str) -> str:
    similarity = (
        f"(1 - {edit_distance} / greatest(length(county), length(spelling), 1))"
    )
    ratio = "least(adm, adm_calculated) / greatest(adm, adm_calculated)"
    return f"IF(adm > {MIN_ADM} AND adm_calculated > {MIN_ADM}, ({similarity} + {ratio}) / 2, {similarity})"


def _build_tiles(
    side: str, df: DataFrame, adm_column: str, id_columns: list[str]
) -> Tiles:
    has_unusable_adm = f"count_if({adm_column} > {MIN_ADM}) < count(*)"
    stats_expr = f"struct(min({adm_column}) AS low, max({adm_column}) AS high, {has_unusable_adm} AS unsized)"
    return partition_into_tiles(
        f"{side}_tile",
        df,
        STATE_YEAR_KEY,
        [adm_column, *id_columns],
        **{side: stats_expr},
    )
