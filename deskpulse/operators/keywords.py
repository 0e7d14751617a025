"""Selecting a channel's keyword messages and auditing the keyword log."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.sketches import approx_distinct
from deskpulse.functions.text import contains_keyword, is_filled, log_time_text
from deskpulse.schemas import LOG_COLUMNS, LOG_HEADINGS
from deskpulse.sources.message_log import newest_first_order


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal for a UTC clock time, whatever the session zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep="T") + "Z").cast("timestamp")


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of post times on the UTC clock."""

    start: dt.datetime
    end: dt.datetime

    @classmethod
    def range_to_midnight(cls, start: str | dt.date, end: str | dt.date) -> Bounds:
        """Start 00:00:00 through end 00:00:00: the rest of the end day is out."""
        s, e = _as_date(start), _as_date(end)
        if s > e:
            raise ValueError(f"start date {s} is after end date {e}")
        return cls(dt.datetime.combine(s, dt.time()), dt.datetime.combine(e, dt.time()))

    @classmethod
    def whole_days(cls, start: str | dt.date, end: str | dt.date) -> Bounds:
        """Start 00:00:00 through the last microsecond of the end day."""
        s, e = _as_date(start), _as_date(end)
        if s > e:
            raise ValueError(f"start date {s} is after end date {e}")
        return cls(dt.datetime.combine(s, dt.time()), dt.datetime.combine(e, dt.time.max))

    @classmethod
    def last_day(cls, now: dt.datetime) -> Bounds:
        """00:00:00 of the day before ``now``'s date through ``now``: 24 to 48 hours."""
        return cls(dt.datetime.combine(now.date() - dt.timedelta(days=1), dt.time()), now)

    def date_text_range(self) -> tuple[str, str]:
        """The log_date texts a row in range can carry, for pruning the log."""
        return (self.start.strftime("%Y-%m-%d %H:%M:%S"), self.end.strftime("%Y-%m-%d %H:%M:%S"))


def filter_bounds(messages: DataFrame, bounds: Bounds) -> DataFrame:
    """Messages posted within ``bounds``, both ends inclusive."""
    sent = F.col("sent_at")
    return messages.where((sent >= utc_instant(bounds.start)) & (sent <= utc_instant(bounds.end)))


def filter_keyword(messages: DataFrame, keyword: str) -> DataFrame:
    """Messages whose filled text contains the keyword, ignoring case."""
    return messages.where(contains_keyword("text", keyword))


def keyword_rows(current: DataFrame, keyword: str) -> DataFrame:
    """Log rows of the current messages with the keyword.

    Keeps ``sent_at`` and ``message_id`` for ordering.
    """
    return filter_keyword(current, keyword).select(
        "sent_at",
        "message_id",
        log_time_text("sent_at").alias("log_date"),
        F.col("text").alias("log_text"),
    )


def newest_messages_first(rows: DataFrame) -> DataFrame:
    """Log rows ordered by post time, then message id, both descending."""
    return rows.orderBy(F.col("sent_at").desc(), F.col("message_id").desc()).select(*LOG_COLUMNS)


def drop_incomplete_rows(rows: DataFrame) -> DataFrame:
    """Rows whose every log field is filled; blanks count as filled."""
    cond = F.lit(True)
    for c in LOG_COLUMNS:
        cond = cond & is_filled(c)
    return rows.where(cond)


def distinct_log_keys(log: DataFrame) -> DataFrame:
    """The distinct (log_date, log_text) pairs already logged."""
    return log.select(*LOG_COLUMNS).distinct()


def prune_log(log: DataFrame, bounds: Bounds | tuple[str, str] | None) -> DataFrame:
    """Log rows that could equal a row in ``bounds``: those with a date text in range.

    Log dates are 'YYYY-MM-DD HH:MM:SS' text, which sorts like time, so a
    row in range can only equal a log row whose text lies between the
    bounds' texts.  ``bounds`` may also be that pair of texts itself.  The
    comparison reaches the log's Parquet scan.
    """
    if bounds is None:
        return log
    lo, hi = bounds.date_text_range() if isinstance(bounds, Bounds) else bounds
    return log.where(F.col("log_date").between(lo, hi))


def mark_unseen(rows: DataFrame, log: DataFrame, bounds: Bounds | tuple[str, str] | None = None) -> DataFrame:
    """``rows`` with ``unseen``: true unless some log row equals it exactly.

    Repeats among the rows keep their own flag each, so two identical new
    rows are both unseen.  The log side is its distinct keys, so the left
    join never multiplies rows; Spark sizes it at run time and broadcasts it
    only when it is small.
    """
    keys = distinct_log_keys(prune_log(log, bounds)).withColumn("_seen", F.lit(True))
    joined = rows.join(keys, list(LOG_COLUMNS), "left")
    return joined.withColumn("unseen", F.col("_seen").isNull()).drop("_seen")


def unseen_messages(rows: DataFrame, log: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """The rows no log row equals exactly; repeats among them all stay.

    Identical rows meet the log as one row with a count and are expanded
    again afterwards, so copies never pile up in one join partition.
    """
    keys = distinct_log_keys(prune_log(log, bounds))
    copies = rows.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    unseen = copies.join(keys, list(LOG_COLUMNS), "left_anti")
    return unseen.select(*LOG_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop(
        "_copy"
    )


def sync_status(matched: Column, added: Column) -> Column:
    """'none_found', 'none_new' or 'added', as a sync reports its outcome."""
    return (
        F.when(matched == 0, F.lit("none_found"))
        .when(added == 0, F.lit("none_new"))
        .otherwise(F.lit("added"))
    )


def count_new_messages(rows: DataFrame, log: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """One row: matched rows, unseen rows among them, and the outcome status.

    Identical rows are counted as one row with a count, so copies never
    pile up in one partition of the comparison with the log.
    """
    copies = drop_incomplete_rows(rows).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    marked = mark_unseen(copies, log, bounds)
    agg = marked.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum(F.when(F.col("unseen"), F.col("copies"))), F.lit(0)).cast("bigint").alias("added"),
    )
    return agg.select("matched", "added", sync_status(F.col("matched"), F.col("added")).alias("status"))


def messages_before_cursor(current_source: DataFrame, offset_id: int = 0, limit: int = 100) -> DataFrame:
    """The ``limit`` messages with the largest ids below ``offset_id`` (0: from the newest).

    ``current_source`` holds message versions of one channel.  The page's
    ids are found from ids alone (a distinct top-k, which moves only ids),
    then only those at most ``limit`` ids are joined back and reduced to
    their current versions.
    """
    from deskpulse.sources.messages import current_messages

    versions = current_source
    if offset_id:
        versions = versions.where(F.col("message_id") < F.lit(int(offset_id)))
    page_ids = (
        versions.select("message_id").distinct().orderBy(F.col("message_id").desc()).limit(int(limit))
    )
    page = versions.join(page_ids, "message_id", "left_semi")
    current = current_messages(page)
    return current.select(
        "message_id", log_time_text("sent_at").alias("Date"), "text"
    ).orderBy(F.col("message_id").desc())


def edited_message_versions(versions: DataFrame, keyword: str) -> DataFrame:
    """Messages fetched with at least two different texts (NULL counts as one).

    Two aggregations: per (message, text), the earliest and latest fetch of
    that text; then per message, the number of texts and the first and last
    one.  Each keeps only one row per group and task before it shuffles.
    """
    key = ["channel", "message_id"]
    per_text = versions.groupBy(*key, "text").agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max_by("sent_at", "fetched_at").alias("sent_at"),
        F.max("fetched_at").alias("last_fetch"),
    )
    per_msg = per_text.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("text", "first_fetch").alias("first_text"),
        F.max_by("text", "last_fetch").alias("last_text"),
        F.max_by("sent_at", "last_fetch").alias("sent_at"),
    )
    return per_msg.where(F.col("versions") >= 2).select(
        *key,
        log_time_text("sent_at").alias("Date"),
        "versions",
        "first_text",
        "last_text",
        contains_keyword("first_text", keyword).alias("first_match"),
        contains_keyword("last_text", keyword).alias("last_match"),
    )


def keyword_matches_by_day(current: DataFrame, channels: DataFrame, keyword: str) -> DataFrame:
    """Per (channel, UTC day) with a match: the number of matching current messages.

    The channel directory is joined after aggregating, when the day table is
    small; the join is left, so unlisted channels keep NULL id and language.
    """
    daily = (
        filter_keyword(current, keyword)
        .groupBy("channel", F.to_date(F.col("sent_at").cast("timestamp_ntz")).alias("day"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    listed = channels.select("channel", "channel_id", "lang")
    return daily.join(listed, "channel", "left").select("channel", "channel_id", "lang", "day", "matches")


def approx_distinct_texts_by_day(current: DataFrame, keyword: str) -> DataFrame:
    """Per UTC day with a match: exact matches and the estimated number of distinct texts."""
    return (
        filter_keyword(current, keyword)
        .groupBy(F.to_date(F.col("sent_at").cast("timestamp_ntz")).alias("day"))
        .agg(F.count(F.lit(1)).alias("matches"), approx_distinct("text").alias("texts_estimate"))
        .orderBy("day")
    )


def log_newest_first(log: DataFrame) -> DataFrame:
    """The log ordered by date text descending, blank dates last."""
    return log.select(*LOG_COLUMNS).orderBy(*newest_first_order())


def log_duplicates(log: DataFrame) -> DataFrame:
    """Each exact (log_date, log_text) pair stored more than once, with its copies; NULL equals NULL."""
    return (
        log.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# A log date cell as a sync writes it: 'YYYY-MM-DD HH:MM:SS', two-digit fields.
LOG_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def log_row_problem(date: Column, text: Column) -> Column:
    """Why a sync could not have written this row, or NULL if it could have.

    'incomplete': a NULL or empty cell; 'header': a stray heading row;
    'bad_date': a date cell not in the log's format or not a real time.
    """
    real_time = F.try_to_timestamp(date, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    well_formed = date.rlike(LOG_DATE_PATTERN) & real_time
    return (
        F.when(~(is_filled(date) & is_filled(text)), F.lit("incomplete"))
        .when((date == F.lit(LOG_HEADINGS[0])) & (text == F.lit(LOG_HEADINGS[1])), F.lit("header"))
        .when(~well_formed, F.lit("bad_date"))
    )


def classify_log_rows(log: DataFrame) -> DataFrame:
    """Every log row with ``reason`` (NULL for rows that pass)."""
    return log.select(*LOG_COLUMNS, log_row_problem(F.col("log_date"), F.col("log_text")).alias("reason"))
