"""Propose ids for renamed or misspelt districts using record linkage on names and grade profiles.

Rows and known districts are both mapped to blocking keys: name variants, and the pattern of size increases and
decreases between consecutive cohorts, which persists as cohorts move up the grades. A key yields a candidate
only if it belongs to exactly one district in the state. This keeps the join many-to-one and the cost linear
in the size of the state. Candidates are then scored on both name and profile similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import GRADES, SHEET_ROW_KEY
from rollbook.enrollment.identity import (
    DISTRICT_KEY,
    HAS_ID,
    LACKS_ID,
    NAME_KEY,
    NAME_ID_KEY,
)
from rollbook.functions.text import comma_separated, quote
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import lookup_join, prefilter_by_keys
from rollbook.session import materialize

HELD_OUT_YEARS = 3

# Special education is not a cohort.
COHORT_GRADES = GRADES[:-1]
STEPS_PER_KEY = 5

# Bucket width for totals on a log scale. Two staggered sets of buckets are used.
SIZE_BAND = 0.4

# Name match weights (log odds): same alphanumeric characters, one typo apart, or same first word.
SAME_LETTERS, ONE_SLIP, SAME_STEM = 8.0, 6.0, 5.0

# Profile match weights: the score for identical profiles, the penalty per unit of mean log ratio, and the minimum score.
SAME_PROFILE = 3.0
PROFILE_PENALTY = 40.0
OTHER_PROFILE = -4.0

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]"
FIRST_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']+"


def propose_ids(
    districts: DataFrame, held_out_years: int = HELD_OUT_YEARS
) -> DataFrame:
    """Return a ``proposed_id`` and a ``confidence`` for every row that backfilling cannot resolve.

    The last ``held_out_years`` are excluded from training. Held-out rows with a known id and a new name
    are also scored, with role 'test', to measure the accuracy of the proposals.
    """
    rows = materialize(
        project(
            districts,
            *SHEET_ROW_KEY,
            *NAME_ID_KEY,
            "adm_tot",
            grades=f"array({comma_separated(COHORT_GRADES)})",
        )
    )
    years = aggregate(rows, years="sort_array(collect_set(school_year))").first().years
    first_held_out = min(years[-held_out_years:], default=0)
    name_id_pairs = materialize(
        aggregate(
            rows.filter(HAS_ID).groupBy(*NAME_ID_KEY),
            learned=f"min(school_year) < {first_held_out}",
        )
    )
    profiles = _build_district_profiles(
        rows.filter(f"{HAS_ID} AND school_year < {first_held_out}")
    )
    rows_to_link = materialize(
        _select_rows_to_link(
            rows.filter("adm_tot IS NOT NULL"), name_id_pairs, first_held_out
        )
    )

    candidates = _generate_candidates(
        rows_to_link, name_id_pairs.filter("learned"), profiles
    )
    proposals = _select_best_candidate(
        lookup_join(
            candidates.join(rows_to_link, [*SHEET_ROW_KEY, "state_id"]),
            profiles,
            DISTRICT_KEY,
            "left",
        )
    )
    return project(
        rows_to_link.join(proposals, list(SHEET_ROW_KEY), "left"),
        *SHEET_ROW_KEY,
        *NAME_KEY,
        "role",
        "true_id",
        "proposed_id",
        confidence="coalesce(confidence, 0)",
    )


def _select_rows_to_link(
    rows: DataFrame, name_id_pairs: DataFrame, first_held_out: int
) -> DataFrame:
    known_names = aggregate(
        name_id_pairs.groupBy(*NAME_KEY), name_learned="bool_or(learned)"
    )
    with_name_match = lookup_join(
        rows.filter(f"{LACKS_ID} OR school_year >= {first_held_out}"),
        known_names,
        NAME_KEY,
        "left",
    )
    unmatched = with_name_match.filter(
        f"IF({LACKS_ID}, name_learned IS NULL, NOT name_learned)"
    )
    known_ids = aggregate(
        name_id_pairs.groupBy(*DISTRICT_KEY), id_learned="bool_or(learned)"
    )
    return project(
        lookup_join(unmatched, known_ids, DISTRICT_KEY, "left").filter(
            f"{LACKS_ID} OR id_learned"
        ),
        *SHEET_ROW_KEY,
        *NAME_KEY,
        "adm_tot",
        "grades",
        role=f"IF({LACKS_ID}, 'unresolved', 'test')",
        true_id="district_id",
    )


def _build_district_profiles(training_rows: DataFrame) -> DataFrame:
    """Return each district's earliest and latest observation, since unknown names mostly occur outside that range."""
    observation = "struct(school_year, adm_tot, grades)"
    profiles = aggregate(
        training_rows.filter("adm_tot > 0").groupBy(*DISTRICT_KEY),
        sightings=f"array(min({observation}), max({observation}))",
    )
    return materialize(profiles)


def _build_name_blocking_keys(
    rows: DataFrame, id_columns: tuple[str, ...]
) -> DataFrame:
    normalized = compute_once(
        rows,
        letters=f"regexp_replace(name, {quote(NON_ALPHANUMERIC_PATTERN)}, '')",
        stem=f"regexp_extract(name, {quote(FIRST_WORD_PATTERN)}, 0)",
    )
    exact_keys = normalized.selectExpr(
        *id_columns,
        f"stack(2, stem, {SAME_STEM}D, letters, {SAME_LETTERS}D) AS (text, evidence)",
    )
    # Symmetric delete matching: names one typo apart are equal after deleting at most one character from each.
    deletions = project(normalized, "*", cut="explode(sequence(0, length(letters)))")
    fuzzy_keys = project(
        deletions,
        *id_columns,
        text="left(letters, cut - 1) || substring(letters, cut + 1)",
        evidence=f"{ONE_SLIP}D",
    )
    return project(
        exact_keys.union(fuzzy_keys),
        *id_columns,
        key="xxhash64(state_id, evidence, text)",
        evidence="evidence",
    )


def _build_profile_blocking_keys(
    observations: DataFrame, id_columns: tuple[str, ...]
) -> DataFrame:
    grade_windows = project(
        project(
            observations.filter("adm_tot > 0"), "*", stagger="explode(array(0D, 0.5D))"
        ),
        "*",
        grade=f"explode(sequence(0, {len(COHORT_GRADES) - STEPS_PER_KEY - 1}))",
    )
    size_bucket = f"stagger, floor(ln(adm_tot) / {SIZE_BAND} + stagger)"
    increase_flags = comma_separated(
        f"grades[grade + {offset}] < grades[grade + {offset + 1}]"
        for offset in range(STEPS_PER_KEY)
    )
    return project(
        grade_windows,
        *id_columns,
        key=f"xxhash64(state_id, {size_bucket}, school_year - grade, {increase_flags})",
        evidence="0D",
    )


def _generate_candidates(
    rows_to_link: DataFrame, name_id_pairs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the districts that share an unambiguous blocking key with each row, with their best name match weight."""
    row_key = (*SHEET_ROW_KEY, "state_id")
    query_keys = _build_name_blocking_keys(rows_to_link, row_key).union(
        _build_profile_blocking_keys(rows_to_link, row_key)
    )
    observations = profiles.selectExpr(*DISTRICT_KEY, "inline(sightings)")
    reference_keys = _build_name_blocking_keys(name_id_pairs, DISTRICT_KEY).union(
        _build_profile_blocking_keys(observations, DISTRICT_KEY)
    )
    districts_by_key = aggregate(
        prefilter_by_keys(reference_keys, query_keys, ["key"]).groupBy(
            "key", "state_id"
        ),
        district_id="min(district_id)",
        shared="min(district_id) != max(district_id)",
    )
    matches = lookup_join(
        query_keys, districts_by_key.filter("NOT shared"), ["key", "state_id"]
    )
    return aggregate(
        matches.groupBy(*row_key, "district_id"), name_evidence="max(evidence)"
    )


def _select_best_candidate(candidates: DataFrame) -> DataFrame:
    """Return each row's best candidate (null unless likelier than no match), with its normalized odds as confidence."""
    same_cohort = "get(seen.grades, grade + seen.school_year - school_year)"
    ratios = f"array_append(transform(grades, (n, grade) -> try_divide(n, {same_cohort})), adm_tot / seen.adm_tot)"
    log_errors = f"transform(sightings, seen -> array_compact(transform({ratios}, ratio -> abs(ln(ratio)))))"
    # An observation that shares few cohorts with the row is weak evidence, so smooth each mean with a neutral prior.
    prior_error = f"double({SAME_PROFILE / PROFILE_PENALTY})"
    distance = f"array_min(transform({log_errors}, m -> aggregate(m, {prior_error}, (a, b) -> a + b) / (size(m) + 1)))"
    profile_score = (
        f"greatest({SAME_PROFILE} - {PROFILE_PENALTY} * {distance}, {OTHER_PROFILE})"
    )
    scored = compute_once(candidates, odds=f"exp(name_evidence + {profile_score})")
    return aggregate(
        scored.groupBy(*SHEET_ROW_KEY),
        proposed_id="IF(max(odds) > 1, min(struct(-odds, district_id)).district_id, NULL)",
        confidence="round(max(odds) / (1 + sum(odds)), 6)",
    )
