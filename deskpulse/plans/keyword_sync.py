"""Keyword-log syncs: append a channel's new keyword messages to the stored log.

A sync selects the current keyword messages in a range, marks those no log
row equals exactly, and appends them; a repeated run finds nothing new.
The log is only appended to, never rewritten.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.operators import keywords as kw
from deskpulse.operators.requests import request_bounds
from deskpulse.plans.message_reports import CHANNEL, KEYWORD, NOW, RANGE_END, RANGE_START, channel_current
from deskpulse.schemas import LOG_COLUMNS
from deskpulse.session import fresh_path, store, table_path
from deskpulse.sources.message_log import (
    append_log_rows,
    ensure_message_log,
    export_log_csv,
    read_log_csv,
    read_message_log,
)
from deskpulse.sources.requests import scan_sync_requests

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOutcome:
    """What a sync reports: matched rows, rows appended, and the status word."""

    matched: int
    added: int

    @property
    def status(self) -> str:
        if self.matched == 0:
            return "none_found"
        return "none_new" if self.added == 0 else "added"


def sync_keyword_log(
    spark: SparkSession,
    current: DataFrame,
    log_path: str,
    keyword: str,
    bounds: kw.Bounds | None = None,
    prune_to_rows: bool = False,
) -> SyncOutcome:
    """Append the unseen keyword rows of ``current`` within ``bounds`` to the log at ``log_path``.

    Creates the log if absent and fails if it has other columns.  Matching,
    the comparison with the log and the append are one Spark job; the two
    counts are observed metrics of that job.  The log is read only for the
    date texts the rows can have: those of ``bounds``, or with no bounds and
    ``prune_to_rows``, the rows' own first and last date text (two strings
    fetched first, so the range reaches the log's scan).
    """
    stored = ensure_message_log(spark, log_path)
    within = current if bounds is None else kw.filter_bounds(current, bounds)
    rows = kw.drop_incomplete_rows(kw.keyword_rows(within, keyword).select(*LOG_COLUMNS))
    log_range: kw.Bounds | tuple[str, str] | None = bounds
    if bounds is None and prune_to_rows:
        lo, hi = rows.agg(F.min("log_date"), F.max("log_date")).first()
        if lo is None:
            return SyncOutcome(0, 0)
        log_range = (lo, hi)
    # Identical rows collapse to one with a count before meeting the log, so
    # a flood of copies is one row in the join; the append writes each copy.
    copies = rows.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    marked = kw.mark_unseen(copies, stored, log_range)
    counts = Observation("keyword_sync")
    observed = marked.observe(
        counts,
        F.coalesce(F.sum("copies"), F.lit(0)).alias("matched"),
        F.coalesce(F.sum(F.when(F.col("unseen"), F.col("copies"))), F.lit(0)).alias("added"),
    )
    new_rows = observed.where("unseen").select(
        *LOG_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    )
    new_rows.select(*LOG_COLUMNS).write.mode("append").parquet(log_path)
    metrics = counts.get
    outcome = SyncOutcome(int(metrics.get("matched") or 0), int(metrics.get("added") or 0))
    log.info("keyword sync: %s matched, %s added (%s)", outcome.matched, outcome.added, outcome.status)
    return outcome


def sync_channel(
    spark: SparkSession,
    tables_dir: str,
    log_path: str,
    bounds: kw.Bounds,
    archive_path: str | None = None,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> SyncOutcome:
    """Append a channel's unseen keyword messages within ``bounds`` to the log; returns the counts."""
    current = channel_current(spark, tables_dir, channel, archive_path, bounds)
    return sync_keyword_log(spark, current, log_path, keyword, bounds)


def keyword_log_sync_range(
    spark: SparkSession,
    tables_dir: str,
    log_path: str,
    archive_path: str | None = None,
    start: str | dt.date = RANGE_START,
    end: str | dt.date = RANGE_END,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Terminal-style sync from start midnight to end midnight; returns the log newest first."""
    bounds = kw.Bounds.range_to_midnight(start, end)
    sync_channel(spark, tables_dir, log_path, bounds, archive_path, channel, keyword)
    return kw.log_newest_first(read_message_log(spark, log_path))


def keyword_log_sync_whole_days(
    spark: SparkSession,
    tables_dir: str,
    log_path: str,
    archive_path: str | None = None,
    start: str | dt.date = RANGE_START,
    end: str | dt.date = RANGE_END,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Web-form sync over whole days from start through end; returns the log newest first."""
    bounds = kw.Bounds.whole_days(start, end)
    sync_channel(spark, tables_dir, log_path, bounds, archive_path, channel, keyword)
    return kw.log_newest_first(read_message_log(spark, log_path))


def keyword_log_sync_last_day(
    spark: SparkSession,
    tables_dir: str,
    log_path: str,
    archive_path: str | None = None,
    now: dt.datetime = NOW,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Sync from yesterday midnight up to now; returns the log newest first."""
    sync_channel(spark, tables_dir, log_path, kw.Bounds.last_day(now), archive_path, channel, keyword)
    return kw.log_newest_first(read_message_log(spark, log_path))


def keyword_log_export_csv(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Export the log as CSV with a header, newest first, and return the rows read back."""
    path = out_path or fresh_path(spark, "keyword_log_csv")
    export_log_csv(read_message_log(spark, table_path(tables_dir, "message_log")), path)
    return read_log_csv(spark, path)


# Read back, the export holds exactly the stored log's rows.
KEYWORD_LOG_EXPORT_CSV_SQL = """
SELECT log_date, log_text FROM message_log
"""


def requests_over_time(matches: DataFrame, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which request holds each match first, and how many matches each request holds.

    ``matches`` has ``sent`` and ``copies``, one row per post time; ``valid``
    has ``ord``, ``start_at`` and ``end_at``.  Every range starts at a
    midnight.  So a request holds the start of each of its days: whole days,
    and its last day up to ``end_at``.  On each day, one pass in time order
    sums the matches up to every request's end, and one pass backwards finds
    the first request that ends later than a match.  Rows grow with the
    matches and with the requests' days, never with their product.

    Returns (``sent``, ``holder``) and (``ord``, ``matched``).
    """
    day = F.to_date("at")
    ends = valid.select(
        "ord",
        "end_at",
        F.explode(F.sequence(F.to_date("start_at"), F.to_date("end_at"))).alias("day"),
    ).select(
        "day",
        F.when(F.to_date("end_at") == F.col("day"), F.col("end_at")).alias("at"),
        "ord",
        F.lit(0).cast("bigint").alias("copies"),
    )
    times = matches.select(F.col("sent").alias("at"), "copies").select(
        day.alias("day"), "at", F.lit(None).cast(valid.schema["ord"].dataType).alias("ord"), "copies"
    )
    # An end without a time is the end of the day.  A match at the very time
    # of an end is held.
    is_end = F.col("ord").isNotNull()
    forward = Window.partitionBy("day").orderBy(F.col("at").asc_nulls_last(), is_end)
    backward = Window.partitionBy("day").orderBy(F.col("at").desc_nulls_first(), is_end.desc())
    line = ends.unionByName(times).select(
        "at",
        "ord",
        F.sum("copies").over(forward).alias("so_far"),
        F.min("ord").over(backward).alias("holder"),
    )
    # Both results read it, so the passes run once.
    line = store(line, fresh_path(matches.sparkSession, "replay_line"))
    held = line.where(~is_end).select(F.col("at").alias("sent"), "holder")
    return held, line.where(is_end).groupBy("ord").agg(F.sum("so_far").alias("matched"))


def replay_requests(
    spark: SparkSession,
    current: DataFrame,
    requests: DataFrame,
    log_path: str,
    keyword: str,
) -> DataFrame:
    """Apply extraction requests in order (requested_at, then run_id) to the log; one outcome row each.

    Running them one after another would be one Spark job per request.  The
    same outcome follows from one set-based job: a keyword row is added by the
    first valid request whose range holds it, unless the starting log already
    has it; every later request finds it logged.
    """
    stored = ensure_message_log(spark, log_path)
    bounds = request_bounds(requests).withColumn("ord", F.struct("requested_at", "run_id"))
    valid = bounds.where(F.col("status") == "ok").select("ord", "start_at", "end_at")
    # Copies (same time, same text) collapse to one row with a count.
    matches = store(
        kw.keyword_rows(current, keyword)
        .select(F.col("sent_at").cast("timestamp_ntz").alias("sent"), *LOG_COLUMNS)
        .groupBy("sent", *LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies")),
        fresh_path(spark, "replay_matches"),
    )
    by_time = matches.groupBy("sent").agg(F.sum("copies").alias("copies"))
    span = by_time.agg(F.min("sent").alias("first"), F.max("sent").alias("last")).first()
    # Days without matches tell nothing.
    midnight = F.lit(span["first"]).cast("timestamp_ntz").cast("date").cast("timestamp_ntz")
    close = F.timestamp_add("DAY", F.lit(1), F.lit(span["last"]).cast("timestamp_ntz").cast("date").cast("timestamp_ntz"))
    near = valid.select(
        "ord", F.greatest("start_at", midnight).alias("start_at"), F.least("end_at", close).alias("end_at")
    ).where("start_at <= end_at")
    held, matched = requests_over_time(by_time, near)
    # A value posted at several times within a second is logged once seen.
    first = F.min("holder").over(Window.partitionBy(*LOG_COLUMNS))
    seen = kw.distinct_log_keys(stored).withColumn("_seen", F.lit(True))
    new_rows = store(
        matches.join(held.where("holder IS NOT NULL"), "sent")
        .withColumn("first_holder", first)
        .join(seen, list(LOG_COLUMNS), "left")
        .where((F.col("holder") == F.col("first_holder")) & F.col("_seen").isNull())
        .select("holder", "copies", *LOG_COLUMNS),
        fresh_path(spark, "replay_rows"),
    )
    appended = new_rows.select(*LOG_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
    append_log_rows(appended, log_path)

    added = new_rows.groupBy(F.col("holder").alias("ord")).agg(F.sum("copies").alias("added"))
    out = (
        bounds.join(matched, "ord", "left")
        .join(added, "ord", "left")
        .select(
            "run_id",
            "status",
            F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        )
    )
    return out.select(
        "run_id",
        F.when(F.col("status") == "ok", kw.sync_status(F.col("matched"), F.col("added")))
        .otherwise(F.col("status"))
        .alias("status"),
        "matched",
        "added",
    )


def keyword_log_replay_requests(
    spark: SparkSession, tables_dir: str, log_path: str, archive_path: str | None = None
) -> DataFrame:
    """Replay the stored extraction requests against the log at ``log_path``; one outcome per request."""
    current = channel_current(spark, tables_dir, CHANNEL, archive_path)
    requests = scan_sync_requests(spark, table_path(tables_dir, "sync_requests"))
    return replay_requests(spark, current, requests, log_path, KEYWORD)
