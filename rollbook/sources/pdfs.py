"""Extract text and its coordinates from PDF reports, using a DataFrame of PDF objects.

Joins traverse the page trees, select the planned pages, fetch their content streams, resolve nested forms and look up
font widths. A window function computes the cumulative text advance within each line. This distributes the pages of a
file across tasks, and pages outside the plan are never interpreted. Files must be unencrypted, with a single
cross-reference table, upright text and simple WinAnsi-encoded fonts with explicit widths.

Text fragments stay grouped in runs with the same font and text state until their bounds are computed. Shared data, such
as page resources and font widths, is therefore stored and joined once per run.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.functions.text import comma_separated
from rollbook.functions.windows import over
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.expansion import expand_rows
from rollbook.operators.joins import broadcast_if_small, lookup_join
from rollbook.operators.screening import ValidationResult
from rollbook.session import materialize
from rollbook.sources import pdf_syntax

NUMBERS = pa.list_(pa.float64())
REFERENCES = pa.list_(pa.int64())
OBJECT_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "is_root": pa.bool_(),
        "kids": REFERENCES,
        "box": NUMBERS,
        "resources": pa.map_(pa.string(), pa.int64()),
        "contents": REFERENCES,
        "matrix": NUMBERS,
        "first_char": pa.float64(),
        "widths": NUMBERS,
        "missing_width": pa.float64(),
        "stream": pa.binary(),
        "reason": pa.string(),
    }
)
TEXT_SCHEMA = pa.schema(
    {
        "line": pa.int32(),
        "place": pa.int32(),
        "x_scale": pa.float64(),
        "y_scale": pa.float64(),
        "x": pa.float64(),
        "y": pa.float64(),
        "text": pa.string(),
        "codes": pa.list_(pa.int32()),
        "kerning": pa.float64(),
    }
)
DRAWING_SCHEMA = pa.schema(
    {
        "place": pa.int32(),
        "font_name": pa.string(),
        "text_state": NUMBERS,
        "form": pa.string(),
        "placing": NUMBERS,
        "alone": pa.bool_(),
        "texts": pa.list_(pa.struct(TEXT_SCHEMA)),
    }
)
PDF_PARSE_ERRORS = (
    ArithmeticError,
    AttributeError,
    LookupError,
    RuntimeError,
    TypeError,
    ValueError,
    zlib.error,
)

OBJECT_KEY = ("report_id", "number")
IDENTITY_MATRIX = "array(1D, 0D, 0D, 1D, 0D, 0D)"

# A call executes the streams of a page or form. It is keyed by its page and the positions of the invoking operators.
CALL_KEY = ("report_id", "page", "call")

# Target stream bytes per task. Streams compress well and are slow to parse, so partitioning by shuffle size would
# produce far too few tasks.
TASK_STREAM_BYTES = 8 * 1024 * 1024


def extract_pdf_fragments(files: DataFrame, plan: DataFrame) -> ValidationResult:
    """Return the ``page``, ``x0``, ``x1``, ``y`` and ``text`` of each text-showing operation on the planned pages.

    Coordinates are in points from the top left corner of the page, rounded to three decimals. A planned file that is
    missing, not a PDF, truncated or unreadable produces no rows and is quarantined.
    """
    objects = materialize(
        expand_rows(
            files.select("report_id", "content"),
            ["content"],
            _parse_pdf_objects,
            OBJECT_SCHEMA,
        )
    )
    metadata = materialize(
        project(objects, "* EXCEPT (stream)", stream_bytes="length(stream)")
    )
    pages = lookup_join(_resolve_pages(metadata), plan, ["report_id"]).filter(
        "page BETWEEN first_page AND last_page"
    )
    drawings = reduce(DataFrame.unionByName, _iter_drawings(pages, objects, metadata))

    rejected = (
        metadata.filter("reason IS NOT NULL")
        .select("report_id", "reason")
        .join(plan, "report_id", "left_semi")
    )
    unreadable = (
        drawings.filter("place IS NULL")
        .selectExpr("report_id", "'unreadable'")
        .distinct()
    )
    rejected = materialize(rejected.union(unreadable))
    text_runs = lookup_join(
        drawings.filter("form IS NULL"),
        broadcast_if_small(rejected),
        ["report_id"],
        "left_anti",
    )
    fragments = _compute_text_bounds(text_runs, metadata)
    return ValidationResult(
        fragments.unionByName(rejected, allowMissingColumns=True),
        fragments.columns,
        ["report_id"],
    )


def _parse_pdf_objects(content: bytes | None) -> list[tuple]:
    if content is None or not content.startswith(b"%PDF-"):
        records = [{"reason": "missing" if content is None else "not_a_pdf"}]
    elif not re.search(rb"[\r\n]%%EOF\r?\n?\Z", content[-8:]):
        records = [{"reason": "cut_off"}]
    else:
        try:
            records = list(pdf_syntax.objects(content))
            # Validate against the schema here, so that a type mismatch rejects only this file.
            pa.array(records, pa.struct(OBJECT_SCHEMA))
        except PDF_PARSE_ERRORS:
            records = [{"reason": "unreadable"}]
    return [tuple(map(record.get, OBJECT_SCHEMA.names)) for record in records]


def _resolve_pages(metadata: DataFrame) -> DataFrame:
    """Return each page tree's leaves, numbered in order, with their own or inherited ``page_box`` and ``names``."""
    nodes = metadata.filter("stream_bytes IS NULL").select(
        *OBJECT_KEY, "kids", "box", "resources", "contents"
    )
    root_exprs = {
        "route": "array(0)",
        "above": "array(-1L)",
        "page_box": "box",
        "names": "resources",
    }
    frontier = project(metadata.filter("is_root"), *OBJECT_KEY, **root_exprs)
    leaves = []
    while True:
        level = lookup_join(
            frontier.filter("NOT array_contains(above, number)"), nodes, OBJECT_KEY
        )
        level = materialize(
            assign(
                level,
                page_box="coalesce(box, page_box)",
                names="coalesce(resources, names)",
            )
        )
        leaves.append(level.filter("kids IS NULL"))
        if level.filter("kids IS NOT NULL").isEmpty():
            page_expr = f"row_number() {over(['report_id'], 'route')}"
            return project(
                reduce(DataFrame.union, leaves),
                "report_id",
                "page_box",
                "names",
                "contents",
                page=page_expr,
            )
        children = level.selectExpr("*", "posexplode(kids) AS (place, kid)")
        next_level = assign(
            children,
            number="kid",
            route="route || array(place)",
            above="above || array(number)",
        )
        frontier = next_level.select(frontier.columns)


def _iter_drawings(
    pages: DataFrame, objects: DataFrame, metadata: DataFrame
) -> Iterator[DataFrame]:
    """Yield the drawings of the pages, then of each level of nested forms. A malformed stream gives an all-null row."""

    def parse_streams(streams: list[bytes], *state: list[float]) -> list[tuple]:
        try:
            return list(pdf_syntax.drawings(b"\n".join(streams), *state))
        except PDF_PARSE_ERRORS:
            return [(None,) * len(DRAWING_SCHEMA)]

    streams = objects.filter("stream IS NOT NULL").select(*OBJECT_KEY, "stream")
    headers = metadata.filter("stream_bytes IS NOT NULL").select(
        *OBJECT_KEY, "resources", "matrix"
    )
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    n_bytes = aggregate(metadata, n_bytes="sum(stream_bytes)").first().n_bytes or 1
    n_partitions = parallelism * math.ceil(n_bytes / (parallelism * TASK_STREAM_BYTES))
    calls = project(
        pages,
        "report_id",
        "page",
        "page_box",
        "names",
        "contents",
        call="array(page)",
        callers="contents",
        placing=IDENTITY_MATRIX,
        matrix=IDENTITY_MATRIX,
        font="bigint(NULL)",
        text_state=f"array({comma_separated(f'{value}D' for value in pdf_syntax.TEXT_STATE.values())})",
    )
    while True:
        stream_refs = calls.selectExpr("*", "posexplode(contents) AS (part, number)")
        call_streams = aggregate(
            lookup_join(stream_refs, streams, OBJECT_KEY)
            .repartition(n_partitions, *CALL_KEY)
            .groupBy(*CALL_KEY),
            parts="sort_array(collect_list(struct(part, stream))).stream",
            **{
                name: f"first({name})"
                for name in calls.drop(*CALL_KEY, "contents").columns
            },
        )
        input_columns = ["parts", "placing", "matrix", "text_state"]
        drawings = expand_rows(
            call_streams,
            input_columns,
            parse_streams,
            DRAWING_SCHEMA,
            pdf_syntax.RUN_TEXTS,
        )
        drawings = materialize(
            assign(
                drawings,
                font="IF(font_name IS NULL, font, try_element_at(names, font_name))",
            )
        )
        yield drawings.drop("names", "callers")

        forms = project(drawings, "*", number="try_element_at(names, form)").filter(
            "NOT array_contains(callers, number)"
        )
        if forms.isEmpty():
            return
        calls = assign(
            lookup_join(forms, headers, OBJECT_KEY),
            names="coalesce(resources, names)",
            contents="array(number)",
            call="call || array(place)",
            callers="callers || array(number)",
            matrix=f"coalesce(matrix, {IDENTITY_MATRIX})",
        ).select(calls.columns)


def _compute_text_bounds(text_runs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the bounds of each text fragment. Only fragments that share a line are shuffled, to sum their widths."""
    state_fields = ("size", "spacing", "word_spacing", "scaling", "leading", "rise")
    fonts = metadata.filter("widths IS NOT NULL").select(
        *OBJECT_KEY, "first_char", "widths", "missing_width"
    )
    runs_with_fonts = assign(
        lookup_join(
            text_runs.withColumnRenamed("font", "number"), fonts, OBJECT_KEY, "left"
        ),
        **{name: f"text_state[{i}]" for i, name in enumerate(state_fields)},
    )

    def advance_expr(char_width: str) -> str:
        return f"aggregate(own.codes, -own.kerning * size / 1000, (width, code) -> width + {char_width}) * scaling / 100"

    glyph_width = (
        "coalesce(get(widths, int(code - first_char)), missing_width, 0) * size / 1000"
    )
    spaced_width = f"{glyph_width} + spacing + IF(code = 32, word_spacing, 0)"
    runs_with_advances = project(
        runs_with_fonts,
        *CALL_KEY,
        "alone",
        "texts",
        "rise",
        advance=f"transform(texts, own -> IF(spacing = 0 AND word_spacing = 0, {advance_expr(glyph_width)}, {advance_expr(spaced_width)}))",
        page_left="least(get(page_box, 0), get(page_box, 2))",
        page_top="greatest(get(page_box, 1), get(page_box, 3))",
    )
    fragments = project(
        runs_with_advances.selectExpr(
            "* EXCEPT (texts)", "posexplode(texts) AS (n, own)"
        ),
        *CALL_KEY,
        "alone",
        "own.line",
        "own.place",
        "own.text",
        width="advance[n] * own.x_scale",
        line_start="own.x - page_left",
        y="page_top - own.y - rise * own.y_scale",
    )
    standalone = project(fragments.filter("alone"), "*", x1="line_start + width")
    shared_line = project(
        fragments.filter("NOT alone"),
        "*",
        x1=f"line_start + sum(width) {over([*CALL_KEY, 'line'], 'place')}",
    )
    bounds = {"x0": "round(x1 - width, 3)", "x1": "round(x1, 3)", "y": "round(y, 3)"}
    return project(
        standalone.union(shared_line), "report_id", "page", **bounds, text="text"
    )
