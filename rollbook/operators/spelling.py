"""Find all pairs of names within an edit distance of two, without comparing all pairs.

Two filters with no false negatives reduce the search to equi-joins:

* Segment filter: split a name into three segments. Two edits leave at least one segment intact and shift it by
  at most two positions (Li et al., "Pass-Join", 2011). This is cheap at any length, but short segments are not
  very selective.
* Deletion filter: two names within two edits become equal after deleting at most two characters from each (Bocek
  et al., "Fast Similarity Search in Large Dictionaries", 2007). This gives few false positives, even among
  millions of similar names, but its cost is quadratic in the name's length.

The segment filter prunes most names and pairs the long ones; the deletion filter pairs the rest. When many long
names share a segment, such as boilerplate, that segment is removed. The remainders of two matching names are still
within two edits, so the segment filter is applied to them again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_separated
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import lookup_join, prefilter_by_keys
from rollbook.session import materialize

MAX_EDITS = 2
N_SEGMENTS = MAX_EDITS + 1

# Known names up to this length are paired by the deletion filter, longer ones by the segment filter.
SHORT_NAME_LENGTH = 48

# A signature is hot, and is split further, if both its query count and its known-name count exceed this.
HOT_SIGNATURE_THRESHOLD = 32

# A name explodes into hundreds of deletion variants, so partitions are sized by row count rather than input bytes.
NAMES_PER_TASK = 10_000
MAX_TASKS = 100_000


def fuzzy_match_names(
    queries: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each ``query`` and ``known`` name pair with equal ``keys`` and within two edits, with its ``distance``.

    Both inputs are read more than once. Lengths and edits are measured in code points.
    """
    scored = project(
        candidate_pairs(queries, known, keys),
        "*",
        distance=f"levenshtein(query, known, {MAX_EDITS})",
    )
    return scored.filter("distance >= 0").distinct()


def candidate_pairs(
    queries: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the name pairs that pass the filters. The result may contain duplicates."""
    key_hash = f"xxhash64({comma_separated(keys)})"
    probes = _probe_signatures(
        project(queries, *keys, "query", signature=key_hash, rest="query")
    )
    index = _index_signatures(
        project(known, *keys, "known", signature=key_hash, rest="known")
    )
    hits = materialize(prefilter_by_keys(index, probes, ["signature"]))

    short_known = (
        hits.filter(f"length(known) <= {SHORT_NAME_LENGTH}")
        .select(*keys, "known")
        .distinct()
    )
    short_queries = queries.filter(f"length(query) <= {SHORT_NAME_LENGTH + MAX_EDITS}")
    n_partitions = min(
        1 + max(hits.count(), queries.count()) // NAMES_PER_TASK, MAX_TASKS
    )
    short = (
        _deletion_signatures(short_queries.repartition(n_partitions), keys, "query"),
        _deletion_signatures(short_known.repartition(n_partitions), keys, "known"),
    )
    long_queries = probes.filter(f"length(query) > {SHORT_NAME_LENGTH - MAX_EDITS}")
    long = _split_hot_signatures(
        long_queries, hits.filter(f"length(known) > {SHORT_NAME_LENGTH}")
    )
    left, right = (
        reduce(DataFrame.unionByName, [df.drop("rest") for df in side])
        for side in zip(short, *long)
    )

    # Force a sort-merge join: Spark underestimates the size of exploded rows and could wrongly broadcast a side.
    return left.join(right.hint("merge"), ["signature", *keys]).select(
        *keys, "query", "known"
    )


def _split_hot_signatures(
    queries: DataFrame, known: DataFrame
) -> Iterator[tuple[DataFrame, ...]]:
    """Split hot signatures level by level, yielding both sides' rows whose signature is rare on at least one side."""
    while True:
        splittable = project(
            known.filter(f"length(rest) >= {N_SEGMENTS}"), "signature", is_query="false"
        )
        combined = project(queries, "signature", is_query="true").union(splittable)
        counts = aggregate(
            combined.groupBy("signature"),
            fewer="least(count_if(is_query), count_if(NOT is_query))",
        )
        hot_keys = materialize(counts.filter(f"fewer > {HOT_SIGNATURE_THRESHOLD}"))
        if hot_keys.isEmpty():
            yield queries, known
            return
        yield tuple(
            lookup_join(side, hot_keys, ["signature"], "left_anti")
            for side in (queries, known)
        )
        queries = materialize(
            _probe_signatures(
                lookup_join(queries, hot_keys, ["signature"], "left_semi")
            ).distinct()
        )
        known = materialize(
            _index_signatures(lookup_join(known, hot_keys, ["signature"], "left_semi"))
        )


def _extend_signature(
    segments: DataFrame, columns: Sequence[str], known_length: str, shift: str
) -> DataFrame:
    """Hash segment ``part`` into ``signature`` and remove it from ``rest``.

    The segment boundaries are those of a known name's ``rest`` of length ``known_length``, offset by ``shift``.
    """
    start, stop = (
        f"int(({boundary}) * {known_length} div {N_SEGMENTS} + {shift})"
        for boundary in ("part", "part + 1")
    )
    return assign(
        segments,
        signature=f"xxhash64(signature, {known_length}, part, substring(rest, {start} + 1, {stop} - {start}))",
        rest=f"left(rest, {start}) || substring(rest, greatest({stop}, 0) + 1)",
    ).select(*columns)


def _index_signatures(known: DataFrame) -> DataFrame:
    segments = project(known, "*", part=f"explode(sequence(0, {N_SEGMENTS - 1}))")
    return _extend_signature(segments, known.columns, "length(rest)", "0")


def _probe_signatures(queries: DataFrame) -> DataFrame:
    """Generate a signature for every query substring that could be an intact segment of a matching known name.

    ``growth`` is the query's length minus the known name's. There is always an intact segment with no more edits
    before it than segments before it, and likewise after it, which bounds its ``shift``.
    """
    offsets = range(-MAX_EDITS, MAX_EDITS + 1)
    alignments = [
        f"struct({segment} AS part, {length_diff} AS growth, {shift} AS shift)"
        for segment in range(N_SEGMENTS)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= MAX_EDITS - segment
    ]
    segments = queries.selectExpr("*", f"inline(array({comma_separated(alignments)}))")
    return _extend_signature(
        segments, queries.columns, "(length(rest) - growth)", "shift"
    )


def _deletion_signatures(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Hash each variant of ``name`` with the characters at ``early`` and ``late`` deleted (0 means no deletion)."""
    positions = project(df, *keys, name, late=f"explode(sequence(0, length({name})))")
    position_pairs = project(
        positions, "*", early="explode(sequence(0, greatest(late - 1, 0)))"
    )
    variant = f"left({name}, early - 1) || substring({name}, early + 1, late - early - 1) || substring({name}, late + 1)"
    return project(
        position_pairs,
        *keys,
        name,
        signature=f"xxhash64({comma_separated(keys)}, {variant})",
    )
