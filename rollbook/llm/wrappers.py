"""Extract the main text of web pages using wrappers induced from all pages on the same host.

Each page is parsed once into a layout (``shape``) and its text lines. Every distinct layout on a host is aligned with
the most common one, which assigns its nodes to *slots*. Spark aggregates line counts per slot across the host, and
these counts determine each layout's wrapper: its content nodes and the template lines within them. No task has to
load an entire host, and results do not depend on partitioning. Text is stored compressed and shuffled once, for
extraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.alignment import (
    LabelTree,
    fingerprint,
    build_label_tree,
    assign_slots,
)
from rollbook.llm.arrays import compress, decompress
from rollbook.llm.content import (
    TEMPLATE_FREQUENCY_THRESHOLD,
    Line,
    SlotStats,
    select_content_nodes,
    flag_boilerplate,
)
from rollbook.llm.corpus import text_or_empty
from rollbook.llm.dom import parse_page
from rollbook.llm.tasks import with_computed_columns
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize

LAYOUT_KEY = ["site", "shape_id"]

# One row per parsed page. The first row of each batch stores the whole batch's ``blocks`` for better compression.
PARSED_SCHEMA = pa.schema(
    {
        "shape_id": pa.int64(),
        "shape": pa.string(),
        "sizes": pa.list_(pa.int64()),  # character count per node
        "story": pa.int64(),  # content hash, equal for pages that differ only in boilerplate
        "node": pa.list_(
            pa.int32()
        ),  # node, line and chars have one entry per distinct line, sorted by node
        "line": pa.list_(pa.int64()),
        "chars": pa.list_(pa.int32()),
        "batch": pa.int64(),
        "place": pa.int32(),
        "blocks": pa.binary(),
    }
)
BLOCKS_SCHEMA = pa.schema(
    {"nodes": pa.list_(pa.int32()), "texts": pa.list_(pa.string())}
)
SLOTS_SCHEMA = pa.schema({"slots": pa.list_(pa.int64())})
WRAPPER_SCHEMA = pa.schema(
    {"content": pa.list_(pa.int32()), "templates": pa.list_(pa.list_(pa.int64()))}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``: its article blocks in order, joined by spaces.

    A page with no host, or the only page on its host, is classified from its own markup and text. Duplicate pages do
    not count toward template detection. Pages may have any length, width and depth. Null or empty ``html`` yields empty
    text, duplicate rows are preserved, other columns are ignored, and empty input yields no rows.
    """
    host = lower(regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1))
    site = (
        when(host != "", xxhash64(host))
        .otherwise(xxhash64("page_id", "url", "html"))
        .alias("site")
    )
    site_pages = pages.select(
        "page_id",
        col("url").cast("string"),
        site,
        text_or_empty("html").cast("binary").alias("html"),
    )
    schema = StructType(
        [*site_pages.drop("html").schema, *from_arrow_schema(PARSED_SCHEMA)]
    ).toNullable()
    parsed_df = materialize(site_pages.mapInArrow(_parse_pages, schema))

    shapes = materialize(_align_shapes(parsed_df))
    wrappers = materialize(
        _induce_wrappers(shapes, _aggregate_slot_stats(parsed_df, shapes))
    )
    page_wrappers = lookup_join(
        parsed_df.select("page_id", "url", "batch", "place", *LAYOUT_KEY),
        wrappers,
        LAYOUT_KEY,
    )
    texts = parsed_df.where(col("blocks").isNotNull()).select(
        col("batch").alias("batch"), "blocks"
    )
    output_schema = site_pages.select(
        "page_id", "url", text_or_empty("html").alias("text")
    ).schema.toNullable()
    return (
        page_wrappers.groupBy("batch")
        .cogroup(texts.groupBy("batch"))
        .applyInArrow(_apply_wrappers, output_schema)
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_id, batch in enumerate(
        filter(len, batches), TaskContext.get().partitionId() << 32
    ):
        *summaries, nodes, texts = zip(
            *(
                _summarize_page(html.as_py().decode(errors="replace"))
                for html in batch["html"]
            )
        )
        blocks = [
            compress(pa.record_batch([nodes, texts], schema=BLOCKS_SCHEMA)),
            *[None] * (len(batch) - 1),
        ]
        parsed = pa.record_batch(
            [*summaries, [batch_id] * len(batch), range(len(batch)), blocks],
            schema=PARSED_SCHEMA,
        )
        passthrough = batch.drop_columns("html")
        yield pa.record_batch(
            [*passthrough.columns, *parsed.columns],
            names=[*passthrough.column_names, *PARSED_SCHEMA.names],
        )


def _summarize_page(html: str) -> tuple:
    page = parse_page(html)
    (shape, nodes), texts = build_label_tree(page), [text for _, text in page.blocks]
    lines = [(node, fingerprint(text), len(text)) for node, text in zip(nodes, texts)]
    sizes = [0] * len(shape.nodes)
    for node, _, chars in lines:
        sizes[node] += chars
    is_boilerplate, _ = flag_boilerplate(shape, sizes)
    content_hash = fingerprint(
        repr([line for node, line, _ in lines if not is_boilerplate[node]])
    )
    shape_json = shape.to_json()
    return (
        fingerprint(shape_json),
        shape_json,
        sizes,
        content_hash,
        *(list(zip(*sorted(set(lines)))) or [()] * 3),
        nodes,
        texts,
    )


def _align_shapes(parsed_df: DataFrame) -> DataFrame:
    """Assign ``slots`` to each distinct layout of a site, ignoring names that occur on only one of its pages."""
    shape_counts = parsed_df.groupBy(LAYOUT_KEY).agg(
        count("*").alias("n"), *(F.max(c).alias(c) for c in ("shape", "sizes"))
    )
    shapes = materialize(shape_counts)
    names = array_distinct(
        flatten(from_json("shape", "names array<array<string>>")["names"])
    )
    name_groups = shapes.select(*LAYOUT_KEY, "n", explode(names).alias("name")).groupBy(
        "site", "name"
    )
    singleton_names = name_groups.agg(
        F.sum("n").alias("n"), F.max("shape_id").alias("shape_id")
    ).where("n = 1")
    shapes = shapes.join(
        singleton_names.groupBy(LAYOUT_KEY).agg(collect_list("name").alias("ignored")),
        LAYOUT_KEY,
        "left",
    )
    shapes = shapes.withColumn("own", struct("shape", "ignored"))
    seeds = shapes.groupBy("site").agg(
        max_by("own", struct("n", "shape_id")).alias("seed")
    )

    def align(batches: Iterator[pa.StructArray]) -> Iterator[list]:
        def parse_tree(record: dict) -> LabelTree:
            return LabelTree.from_json(record["shape"], set(record["ignored"] or ()))

        for batch in batches:
            yield [
                [
                    assign_slots(
                        parse_tree(row["own"]), parse_tree(row["seed"]), row["site"]
                    )
                    for row in batch.to_pylist()
                ]
            ]

    aligned_df = with_computed_columns(
        lookup_join(shapes, seeds, ["site"]),
        struct("own", "seed", "site"),
        align,
        SLOTS_SCHEMA,
    )
    return aligned_df.select(*LAYOUT_KEY, "shape", "sizes", "slots")


def _aggregate_slot_stats(parsed_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute the ``SlotStats`` fields for each ``slot``, after deduplicating each site's pages by content hash."""
    unique_pages = parsed_df.groupBy("site", "story").agg(
        F.min(struct("shape_id", "node", "line", "chars")).alias("page")
    )
    page_slots = lookup_join(
        unique_pages.select("site", "page.*"),
        shapes.select(*LAYOUT_KEY, "slots"),
        LAYOUT_KEY,
    )
    lines = page_slots.selectExpr("*", "posexplode(node) AS (i, own)").selectExpr(
        "slots[own] AS slot",
        "line[i] AS line",
        "chars[i] AS chars",
        "NOT own <=> get(node, i - 1) AS is_first",
    )
    line_counts = lines.groupBy("slot", "line").agg(
        count("*").alias("n_lines"),
        count_if("is_first").alias("n_pages"),
        F.sum("chars").alias("chars"),
    )
    # Lines that occur once only contribute to the totals, so collapse them into one row per slot.
    sums = [F.sum(name).alias(name) for name in ("n_pages", "n_lines", "chars")]
    repeated_line = when(col("n_lines") > 1, col("line")).alias("line")
    line_counts = materialize(line_counts.groupBy("slot", repeated_line).agg(*sums))

    totals = line_counts.groupBy("slot").agg(*sums)
    lines = line_counts.dropna().select(
        "slot", struct("line", "n_lines", "chars").alias("own")
    )
    frequent_lines = lookup_join(lines, totals, ["slot"]).where(
        col("own.n_lines") >= TEMPLATE_FREQUENCY_THRESHOLD * col("n_pages")
    )
    return totals.join(
        frequent_lines.groupBy("slot").agg(collect_list("own").alias("common")),
        "slot",
        "left",
    )


def _induce_wrappers(shapes: DataFrame, slot_stats: DataFrame) -> DataFrame:
    def induce_wrapper(row: dict) -> dict[int, list[int]]:
        # Nodes populated only on duplicate pages have no statistics, so fall back to their own size.
        node_stats = [
            SlotStats(int(size > 0), int(size > 0), size) for size in row["sizes"]
        ]
        for node, *counts, frequent_lines in map(dict.values, row["held"] or ()):
            node_stats[node] = SlotStats(
                *counts, [Line(*line.values()) for line in frequent_lines or ()]
            )
        return select_content_nodes(LabelTree.from_json(row["shape"]), node_stats)

    def process_batches(batches: Iterator[pa.StructArray]) -> Iterator[list]:
        for batch in batches:
            wrappers = list(map(induce_wrapper, batch.to_pylist()))
            yield [
                list(map(list, wrappers)),
                [list(wrapper.values()) for wrapper in wrappers],
            ]

    nodes = lookup_join(
        shapes.select(*LAYOUT_KEY, posexplode("slots").alias("node", "slot")),
        slot_stats,
        ["slot"],
    )
    layout_stats = nodes.groupBy(LAYOUT_KEY).agg(
        collect_list(struct("node", *SlotStats._fields)).alias("held")
    )
    wrappers_df = with_computed_columns(
        shapes.join(layout_stats, LAYOUT_KEY, "left"),
        struct("shape", "sizes", "held"),
        process_batches,
        WRAPPER_SCHEMA,
    )
    return wrappers_df.select(*LAYOUT_KEY, *WRAPPER_SCHEMA.names)


def _apply_wrappers(pages: pa.Table, texts: pa.Table) -> pa.Table:
    def extract_text(
        nodes: list[int],
        blocks: list[str],
        content_nodes: list[int],
        templates: list[list[int]],
    ) -> str:
        template_hashes = dict(zip(content_nodes, map(set, templates)))
        content_blocks = (
            (node, text) for node, text in zip(nodes, blocks) if node in template_hashes
        )
        return " ".join(
            text
            for node, text in content_blocks
            if fingerprint(text) not in template_hashes[node]
        )

    blocks = decompress(texts["blocks"][0].as_py(), BLOCKS_SCHEMA).take(
        pages["place"].to_numpy()
    )
    columns = (
        column.to_pylist()
        for column in (*blocks.columns, pages["content"], pages["templates"])
    )
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(map(extract_text, *columns), pa.string())
    )
