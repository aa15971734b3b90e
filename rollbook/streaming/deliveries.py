"""Streaming jobs that monitor the content and timing of office deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.conditions import first_match
from rollbook.functions.numbers import total
from rollbook.functions.windows import PRECEDING_ROWS_FRAME, over, run_number
from rollbook.operators.columns import aggregate, project
from rollbook.operators.ordering import with_previous
from rollbook.operators.screening import ValidationResult
from rollbook.session import materialize
from rollbook.sources.archives import ARCHIVE_COLUMNS, expand_archives
from rollbook.sources.inputs import InputTables
from rollbook.sources.landing import write_files
from rollbook.sources.tables import OutputTables
from rollbook.streaming.running import process_available_batches

# Session gap: a row that arrives more than this long after the office's previous row starts a new delivery.
DELIVERY_GAP_HOURS = 24

MICROS_PER_HOUR = 3_600_000_000
UTC_YEAR_LANDED = "year(timestampadd(MICROSECOND, unix_micros(landed_at), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"

DOWNLOAD_SERIES_KEY = ("office_id", "school_year")


def stream_delivery_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_hours: int = DELIVERY_GAP_HOURS,
) -> DataFrame:
    """Sessionize incoming sheet rows into deliveries per office, and count the overdue rows.

    Maintains the ``deliveries`` table. A late-arriving row may merge two existing deliveries.
    """
    inputs = InputTables(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    deliveries = outputs.table(
        "deliveries", key=("office_id", "started_at"), bucket_by=["office_id"]
    )
    gap_micros = int(gap_hours * MICROS_PER_HOUR)

    def process_batch(batch: DataFrame, label: str) -> None:
        if deliveries.label == label:
            return
        spans = _aggregate_time_buckets(batch, gap_micros)
        existing_sessions = None
        if deliveries.exists:
            spans = materialize(spans)
            existing_sessions = deliveries.read_for(spans)
            spans = spans.unionByName(existing_sessions)
        deliveries.upsert(
            _merge_spans(spans, gap_micros), deletes=existing_sessions, label=label
        )

    process_available_batches(
        inputs.stream("sheet_rows", files_per_batch).drop("cells"),
        outputs,
        "deliveries",
        process_batch,
    )
    sessions = (
        deliveries.read()
        if deliveries.exists
        else _aggregate_time_buckets(inputs.empty("sheet_rows"), gap_micros)
    )
    return sessions.selectExpr(
        "office_id",
        "started_at",
        "ended_at",
        "n_rows",
        "bigint(size(school_years)) AS n_sheets",
        "n_overdue",
    )


def _aggregate_time_buckets(sheet_rows: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate each office's rows into time buckets one session gap long, which cannot span two deliveries.

    This bounds the later sort by the time range covered, regardless of how many rows an office sends.
    """
    bucketed = project(
        sheet_rows,
        "*",
        slot=f"unix_micros(landed_at) - pmod(unix_micros(landed_at), {gap_micros})",
    )
    return aggregate(
        bucketed.groupBy("office_id", "slot", "school_year"),
        started_at="min(landed_at)",
        ended_at="max(landed_at)",
        n_rows="count(*)",
        school_years="array(school_year)",
        n_overdue=f"count_if({UTC_YEAR_LANDED} - 1 > school_year)",
    ).drop("slot", "school_year")


def _merge_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each office's time spans that overlap or are at most ``gap_micros`` apart."""
    max_previous_end = f"max(unix_micros(ended_at)) {over(['office_id'], 'started_at', PRECEDING_ROWS_FRAME)}"
    flagged = project(
        spans,
        "*",
        after_gap=f"unix_micros(started_at) - {max_previous_end} > {gap_micros}",
    )
    sessionized = project(
        flagged, "*", delivery=run_number("after_gap", ["office_id"], "started_at")
    )
    return aggregate(
        sessionized.groupBy("office_id", "delivery"),
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_rows="sum(n_rows)",
        school_years="sort_array(array_distinct(flatten(collect_set(school_years))))",
        n_overdue="sum(n_overdue)",
    ).drop("delivery")


def stream_archive_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Extract archives as they are downloaded, and log whether each is new, revised, a duplicate or unusable.

    Files are written to ``downloads/<archive_id>/<year folder>``. Maintains the tables ``archive_members``, which
    quarantines unusable archives, and ``archive_log``. An out-of-order download updates the status of later ones.
    """
    inputs = InputTables(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    members = outputs.table("archive_members")
    archive_log = outputs.table(
        "archive_log", key=["archive_id"], bucket_by=DOWNLOAD_SERIES_KEY
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        unpacked = materialize(_unpack(batch))
        if members.label != label:
            written_files = write_files(
                batch,
                unpacked.filter("path IS NOT NULL"),
                outputs.path("downloads"),
                "archive_id",
            )
            member_rows = written_files.unionByName(
                unpacked.filter("reason IS NOT NULL"), allowMissingColumns=True
            )
            members.append(
                ValidationResult(
                    member_rows, (*ARCHIVE_COLUMNS, "path", "location"), ARCHIVE_COLUMNS
                ),
                label,
            )
        downloads = _summarize_downloads(unpacked)
        if archive_log.exists:
            downloads = materialize(downloads)
            downloads = downloads.unionByName(
                archive_log.read_for(downloads).drop("status")
            ).distinct()
        archive_log.upsert(_with_status(downloads))

    process_available_batches(
        inputs.stream("zip_archives", files_per_batch),
        outputs,
        "archives",
        process_batch,
    )
    log_rows = (
        archive_log.read()
        if archive_log.exists
        else _with_status(_summarize_downloads(_unpack(inputs.empty("zip_archives"))))
    )
    return log_rows.selectExpr(
        "archive_id", *DOWNLOAD_SERIES_KEY, "status", "n_files", "unpacked_bytes"
    )


def _unpack(archives: DataFrame) -> DataFrame:
    return expand_archives(project(archives, "*", digest="sha2(content, 256)"))


def _summarize_downloads(unpacked: DataFrame) -> DataFrame:
    return aggregate(
        unpacked.groupBy(
            "archive_id", *DOWNLOAD_SERIES_KEY, "landed_at", "digest", "reason"
        ),
        n_files="IF(reason IS NULL, count(path), NULL)",
        unpacked_bytes=f"IF(reason IS NULL, {total('size_bytes')}, NULL)",
    )


def _with_status(downloads: DataFrame) -> DataFrame:
    """Add ``status`` by comparing each usable download with the previous one. Uses digests to avoid sorting content."""
    flagged = project(downloads, "*", usable="reason IS NULL")
    with_previous_digest = with_previous(
        flagged, [*DOWNLOAD_SERIES_KEY, "usable"], ["landed_at", "archive_id"], "digest"
    )
    status_conditions = {
        "missing": "reason = 'missing'",
        "damaged": "NOT usable",
        "first": "previous IS NULL",
        "repeat": "previous = digest",
    }
    return project(
        with_previous_digest,
        *downloads.columns,
        status=first_match(status_conditions, "revision"),
    )
