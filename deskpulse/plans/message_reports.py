"""Message and keyword-log jobs over the stored ``messages``, ``channels`` and ``message_log``.

Each job takes the session and the folder holding the tables.  The
``*_SQL`` constants state results independently in DuckDB SQL over the same
tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import contains_keyword, log_time_text
from deskpulse.functions.timeops import wall_clock_time
from deskpulse.operators import erasure, shifts
from deskpulse.operators import keywords as kw
from deskpulse.operators.requests import request_bounds
from deskpulse.plans.upserts import archive_versions
from deskpulse.session import fresh_path, store, table_path, use_utc
from deskpulse.sources.message_log import read_message_log
from deskpulse.sources.messages import current_messages, scan_channels, scan_messages
from deskpulse.sources.requests import scan_sync_requests

# The extraction's channel and keyword, and the dates its example runs use.
CHANNEL = "muenzkai_de"
KEYWORD = "btc"
RANGE_START = dt.date(2024, 4, 15)
RANGE_END = dt.date(2024, 4, 30)
NOW = dt.datetime(2024, 4, 30, 12, 0, 0)


def channel_current(
    spark: SparkSession,
    tables_dir: str,
    channel: str = CHANNEL,
    archive_path: str | None = None,
    bounds: kw.Bounds | None = None,
) -> DataFrame:
    """The channel's messages posted within ``bounds``, one current version each.

    An edit changes a message's text but not its post time, so the range is
    applied to the fetched versions and reaches their scan.  They come from
    the stored table, or from a maintained archive
    (``upserts.merge_into_archive``).
    """
    use_utc(spark)
    if archive_path is None:
        versions = scan_messages(spark, table_path(tables_dir, "messages"), channel)
    else:
        versions = archive_versions(spark, archive_path).where(F.col("channel") == F.lit(channel))
    return current_messages(versions if bounds is None else kw.filter_bounds(versions, bounds))


def channel_messages_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One channel's history as the chat service shows it now, times as UTC clock time."""
    cur = channel_current(spark, tables_dir)
    return cur.select(
        "message_id",
        wall_clock_time("sent_at").alias("sent_at"),
        wall_clock_time("edited_at").alias("edited_at"),
        "text",
    )


_CURRENT_CTE = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY channel, message_id ORDER BY fetched_at DESC) AS rn
        FROM messages
    ) WHERE rn = 1
), chan AS (
    SELECT message_id, sent_at AT TIME ZONE 'UTC' AS sent_utc, text FROM cur WHERE channel = 'muenzkai_de'
), hits AS (
    SELECT message_id, sent_utc, strftime(sent_utc, '%Y-%m-%d %H:%M:%S') AS log_date, text AS log_text
    FROM chan WHERE text IS NOT NULL AND length(text) > 0 AND contains(lower(text), 'btc')
)
"""

CHANNEL_MESSAGES_CURRENT_SQL = (
    _CURRENT_CTE
    + """
SELECT message_id, sent_at AT TIME ZONE 'UTC' AS sent_at, edited_at AT TIME ZONE 'UTC' AS edited_at, text
FROM cur WHERE channel = 'muenzkai_de'
"""
)


def _matches(
    spark: SparkSession,
    tables_dir: str,
    bounds: kw.Bounds | None,
    archive_path: str | None = None,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> DataFrame:
    return kw.keyword_rows(channel_current(spark, tables_dir, channel, archive_path, bounds), keyword)


def keyword_matches_range(
    spark: SparkSession,
    tables_dir: str,
    archive_path: str | None = None,
    start: str | dt.date = RANGE_START,
    end: str | dt.date = RANGE_END,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> DataFrame:
    """The channel's keyword messages from start midnight to end midnight, newest first."""
    bounds = kw.Bounds.range_to_midnight(start, end)
    return kw.newest_messages_first(_matches(spark, tables_dir, bounds, archive_path, channel, keyword))


KEYWORD_MATCHES_RANGE_SQL = (
    _CURRENT_CTE
    + """
SELECT log_date, log_text FROM hits
WHERE sent_utc BETWEEN TIMESTAMP '2024-04-15 00:00:00' AND TIMESTAMP '2024-04-30 00:00:00'
ORDER BY sent_utc DESC, message_id DESC
"""
)


def keyword_matches_whole_days(
    spark: SparkSession,
    tables_dir: str,
    archive_path: str | None = None,
    start: str | dt.date = RANGE_START,
    end: str | dt.date = RANGE_END,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> DataFrame:
    """The channel's keyword messages for whole days from start through end, newest first."""
    bounds = kw.Bounds.whole_days(start, end)
    return kw.newest_messages_first(_matches(spark, tables_dir, bounds, archive_path, channel, keyword))


KEYWORD_MATCHES_WHOLE_DAYS_SQL = (
    _CURRENT_CTE
    + """
SELECT log_date, log_text FROM hits
WHERE sent_utc >= TIMESTAMP '2024-04-15 00:00:00' AND sent_utc < TIMESTAMP '2024-05-01 00:00:00'
ORDER BY sent_utc DESC, message_id DESC
"""
)


def keyword_matches_last_day(
    spark: SparkSession,
    tables_dir: str,
    archive_path: str | None = None,
    now: dt.datetime = NOW,
    channel: str = CHANNEL,
    keyword: str = KEYWORD,
) -> DataFrame:
    """The channel's keyword messages from yesterday midnight up to now, newest first."""
    bounds = kw.Bounds.last_day(now)
    return kw.newest_messages_first(_matches(spark, tables_dir, bounds, archive_path, channel, keyword))


KEYWORD_MATCHES_LAST_DAY_SQL = (
    _CURRENT_CTE
    + """
SELECT log_date, log_text FROM hits
WHERE sent_utc BETWEEN TIMESTAMP '2024-04-29 00:00:00' AND TIMESTAMP '2024-04-30 12:00:00'
ORDER BY sent_utc DESC, message_id DESC
"""
)


def keyword_matches_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC day, how many current messages contain the keyword."""
    use_utc(spark)
    current = current_messages(scan_messages(spark, table_path(tables_dir, "messages")))
    channels = scan_channels(spark, table_path(tables_dir, "channels"))
    return kw.keyword_matches_by_day(current, channels, KEYWORD)


KEYWORD_MATCHES_BY_DAY_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY channel, message_id ORDER BY fetched_at DESC) AS rn
        FROM messages
    ) WHERE rn = 1
)
SELECT c.channel, ch.channel_id, ch.lang, CAST(c.sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS matches
FROM cur c LEFT JOIN channels ch ON ch.channel = c.channel
WHERE c.text IS NOT NULL AND length(c.text) > 0 AND contains(lower(c.text), 'btc')
GROUP BY 1, 2, 3, 4
"""


def approx_distinct_keyword_texts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the channel's keyword messages and an estimate of their distinct texts."""
    return kw.approx_distinct_texts_by_day(channel_current(spark, tables_dir), KEYWORD)


def messages_before_cursor(
    spark: SparkSession, tables_dir: str, offset_id: int = 0, limit: int = 100
) -> DataFrame:
    """One page of the channel's history: the newest ``limit`` messages below the cursor."""
    use_utc(spark)
    versions = scan_messages(spark, table_path(tables_dir, "messages"), CHANNEL)
    return kw.messages_before_cursor(versions, offset_id, limit)


MESSAGES_BEFORE_CURSOR_SQL = (
    _CURRENT_CTE
    + """
SELECT message_id, strftime(sent_utc, '%Y-%m-%d %H:%M:%S') AS "Date", text
FROM chan ORDER BY message_id DESC LIMIT 100
"""
)


def edited_message_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages fetched with different texts, with first and last text and their keyword flags."""
    use_utc(spark)
    return kw.edited_message_versions(scan_messages(spark, table_path(tables_dir, "messages")), KEYWORD)


EDITED_MESSAGE_VERSIONS_SQL = """
WITH g AS (
    SELECT channel, message_id,
           count(DISTINCT coalesce(text, chr(0) || 'null')) AS versions,
           arg_min_null(text, fetched_at) AS first_text,
           arg_max_null(text, fetched_at) AS last_text,
           arg_max(sent_at, fetched_at) AS sent_at
    FROM messages GROUP BY channel, message_id
)
SELECT channel, message_id, strftime(sent_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS "Date",
       CAST(versions AS BIGINT) AS versions, first_text, last_text,
       coalesce(first_text IS NOT NULL AND length(first_text) > 0 AND contains(lower(first_text), 'btc'), false),
       coalesce(last_text IS NOT NULL AND length(last_text) > 0 AND contains(lower(last_text), 'btc'), false)
FROM g WHERE versions >= 2
"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(tables_dir, "message_log"))


def keyword_log_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored log row, newest first by its date text, blank dates last."""
    return kw.log_newest_first(_log(spark, tables_dir))


KEYWORD_LOG_NEWEST_FIRST_SQL = """
SELECT log_date, log_text FROM message_log
ORDER BY (log_date IS NULL OR log_date = ''), log_date DESC
"""


def keyword_log_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (log_date, log_text) pair stored more than once, with its number of copies."""
    return kw.log_duplicates(_log(spark, tables_dir))


KEYWORD_LOG_DUPLICATES_SQL = """
SELECT log_date, log_text, CAST(count(*) AS BIGINT) AS copies
FROM message_log GROUP BY log_date, log_text HAVING count(*) >= 2
"""


def keyword_log_validation(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Log rows a sync could not have written, with the reason; passing rows are kept apart.

    One pass writes both parts under ``out_path``, as the partitions
    ``outcome=passing`` and ``outcome=quarantine``; the quarantined rows
    are returned.
    """
    out = out_path or fresh_path(spark, "keyword_log_validation")
    classified = kw.classify_log_rows(_log(spark, tables_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("passing")).otherwise(F.lit("quarantine"))
    )
    classified.write.partitionBy("outcome").parquet(out)
    stored = spark.read.schema(classified.schema).parquet(out)
    return stored.where(F.col("outcome") == "quarantine").drop("outcome")


KEYWORD_LOG_VALIDATION_SQL = """
SELECT log_date, log_text, reason FROM (
    SELECT log_date, log_text,
        CASE
            WHEN log_date IS NULL OR log_date = '' OR log_text IS NULL OR log_text = '' THEN 'incomplete'
            WHEN log_date = 'Date' AND log_text = 'BTC Messages' THEN 'header'
            WHEN NOT regexp_full_match(log_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 OR try_strptime(log_date, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date'
        END AS reason
    FROM message_log
) WHERE reason IS NOT NULL
"""


def sync_request_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed request validated and turned into inclusive bounds, or rejected with a reason."""
    use_utc(spark)
    requests = scan_sync_requests(spark, table_path(tables_dir, "sync_requests"))
    return request_bounds(requests).drop("requested_at")


SYNC_REQUEST_BOUNDS_SQL = """
WITH r AS (
    SELECT *,
        (front_end = 'cmd' AND lower(last_day) = 'y') OR (front_end = 'web' AND last_day = 'true') AS is_last,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(start_date, '%Y-%m-%d') END AS s,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(end_date, '%Y-%m-%d') END AS e
    FROM sync_requests
), st AS (
    SELECT *, CASE WHEN coalesce(is_last, false) THEN 'ok'
                   WHEN s IS NULL OR e IS NULL THEN 'invalid_date'
                   WHEN s > e THEN 'reversed' ELSE 'ok' END AS status
    FROM r
)
SELECT run_id,
       CASE WHEN coalesce(is_last, false) THEN 'last_day' ELSE 'range' END AS mode,
       status,
       CASE WHEN status = 'ok' THEN
            CASE WHEN coalesce(is_last, false) THEN CAST(CAST(requested_at AS DATE) - 1 AS TIMESTAMP)
                 ELSE CAST(s AS TIMESTAMP) END END AS start_at,
       CASE WHEN status = 'ok' THEN
            CASE WHEN coalesce(is_last, false) THEN requested_at
                 WHEN front_end = 'web' THEN CAST(e AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND
                 ELSE CAST(e AS TIMESTAMP) END END AS end_at
FROM st
"""


def keyword_sync_unseen_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the terminal sync: the rows it would append to the log; nothing is written."""
    bounds = kw.Bounds.range_to_midnight(RANGE_START, RANGE_END)
    rows = _matches(spark, tables_dir, bounds).select("log_date", "log_text")
    return kw.unseen_messages(rows, _log(spark, tables_dir), bounds)


_UNSEEN_SQL_BODY = """
, inrange AS (
    SELECT log_date, log_text FROM hits
    WHERE sent_utc BETWEEN TIMESTAMP '2024-04-15 00:00:00' AND TIMESTAMP '2024-04-30 00:00:00'
)
"""

KEYWORD_SYNC_UNSEEN_ROWS_SQL = (
    _CURRENT_CTE
    + _UNSEEN_SQL_BODY
    + """
SELECT i.log_date, i.log_text FROM inrange i
WHERE NOT EXISTS (
    SELECT 1 FROM message_log l WHERE l.log_date = i.log_date AND l.log_text = i.log_text
)
"""
)


def keyword_sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome the terminal sync reports: matched, added and the status word."""
    bounds = kw.Bounds.range_to_midnight(RANGE_START, RANGE_END)
    rows = _matches(spark, tables_dir, bounds).select("log_date", "log_text")
    return kw.count_new_messages(rows, _log(spark, tables_dir), bounds)


KEYWORD_SYNC_COUNTS_SQL = (
    _CURRENT_CTE
    + _UNSEEN_SQL_BODY
    + """
, c AS (
    SELECT CAST(count(*) AS BIGINT) AS matched,
           CAST(count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM message_log l WHERE l.log_date = i.log_date AND l.log_text = i.log_text
           )) AS BIGINT) AS added
    FROM inrange i
)
SELECT matched, added,
       CASE WHEN matched = 0 THEN 'none_found' WHEN added = 0 THEN 'none_new' ELSE 'added' END AS status
FROM c
"""
)


def keyword_log_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the channel's keyword messages and how many of them the log lacks.

    A message is missing when no log row equals its (time text, text)
    exactly, as a sync would judge it; a day with missing rows is one a
    sync over it would add to.  Identical rows are compared once, with a
    count, and the log is joined by its distinct keys.
    """
    rows = _matches(spark, tables_dir, None).select(
        F.to_date(F.col("sent_at").cast("timestamp_ntz")).alias("day"), "log_date", "log_text"
    )
    copies = rows.groupBy("day", "log_date", "log_text").agg(F.count(F.lit(1)).alias("copies"))
    marked = kw.mark_unseen(copies, _log(spark, tables_dir))
    return (
        marked.groupBy("day")
        .agg(
            F.sum("copies").cast("bigint").alias("matches"),
            F.coalesce(F.sum(F.when(F.col("unseen"), F.col("copies"))), F.lit(0)).cast("bigint").alias("missing"),
        )
        .orderBy("day")
    )


KEYWORD_LOG_COVERAGE_BY_DAY_SQL = (
    _CURRENT_CTE
    + """
SELECT CAST(sent_utc AS DATE) AS day, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM message_log l WHERE l.log_date = h.log_date AND l.log_text = h.log_text
       )) AS BIGINT) AS missing
FROM hits h
GROUP BY 1
ORDER BY 1
"""
)


def keyword_activity_by_author(spark: SparkSession, tables_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Per channel and author with a match: their current messages, and those with the keyword.

    Messages whose author is not known form one row per channel.
    """
    use_utc(spark)
    key = ["channel", "message_id"]
    current = current_messages(scan_messages(spark, table_path(tables_dir, "messages")).select(*key, "fetched_at", "text"))
    authors = spark.read.parquet(table_path(tables_dir, "message_authors")).groupBy(*key).agg(
        F.max("author_id").alias("author_id")
    )
    counts = current.join(authors, key, "left").groupBy("channel", "author_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(contains_keyword("text", keyword)).alias("matches")
    )
    return counts.where("matches > 0")


KEYWORD_ACTIVITY_BY_AUTHOR_SQL = """
WITH cur AS (
    SELECT channel, message_id, arg_max(coalesce(text, ''), fetched_at) AS text FROM messages GROUP BY ALL
), who AS (SELECT DISTINCT * FROM message_authors)
SELECT channel, author_id, count(*) AS messages, count(*) FILTER (contains(lower(text), 'btc')) AS matches
FROM cur LEFT JOIN who USING (channel, message_id) GROUP BY ALL HAVING matches > 0
"""


def keyword_log_trace(spark: SparkSession, tables_dir: str, channel: str = CHANNEL) -> DataFrame:
    """Every log row with the message it came from.

    ``origin`` is 'current' if a message still reads so, 'outdated' if only an
    earlier version did, 'unknown' if no message explains the row.
    """
    use_utc(spark)
    versions = scan_messages(spark, table_path(tables_dir, "messages"), channel)
    newest = versions.groupBy("message_id").agg(F.max("fetched_at").alias("newest"))
    said = versions.where("text <> ''").join(newest, "message_id").groupBy(
        log_time_text("sent_at").alias("log_date"), F.col("text").alias("log_text")
    ).agg(
        F.min(F.when(F.col("fetched_at") == F.col("newest"), F.col("message_id"))).alias("current_id"),
        F.min("message_id").alias("any_id"),
    )
    origin = F.when(F.col("current_id").isNotNull(), "current").when(F.col("any_id").isNotNull(), "outdated").otherwise("unknown")
    return _log(spark, tables_dir).join(said, ["log_date", "log_text"], "left").select(
        "log_date", "log_text", origin.alias("origin"), F.coalesce("current_id", "any_id").alias("message_id")
    )


KEYWORD_LOG_TRACE_SQL = """
WITH v AS (
    SELECT message_id, strftime(sent_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS log_date, text AS log_text,
           fetched_at = max(fetched_at) OVER (PARTITION BY message_id) AS is_current
    FROM messages WHERE channel = 'muenzkai_de'
)
SELECT l.log_date, l.log_text,
       CASE WHEN bool_or(is_current) THEN 'current' WHEN count(message_id) > 0 THEN 'outdated' ELSE 'unknown' END AS origin,
       coalesce(min(message_id) FILTER (is_current), min(message_id)) AS message_id
FROM (SELECT *, row_number() OVER () AS n FROM message_log) l
LEFT JOIN v ON l.log_date = v.log_date AND l.log_text = v.log_text AND l.log_text <> ''
GROUP BY n, l.log_date, l.log_text
"""


def keyword_activity_shifts(spark: SparkSession, tables_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Per channel, the days on which talk about the keyword rose or fell for good."""
    use_utc(spark)
    return shifts.keyword_activity_shifts(current_messages(scan_messages(spark, table_path(tables_dir, "messages"))), keyword)


#: A member who asked to be forgotten.
ERASED_AUTHOR = 7900000000


def author_erasure(
    spark: SparkSession, tables_dir: str, author_id: int = ERASED_AUTHOR, out_dir: str | None = None
) -> DataFrame:
    """Write the archive, the author table and the keyword log without what one member wrote; return the log."""
    use_utc(spark)
    out_dir = out_dir or fresh_path(spark, "author-erasure")
    messages = scan_messages(spark, table_path(tables_dir, "messages"))
    authors = spark.read.parquet(table_path(tables_dir, "message_authors"))
    keys = erasure.authored_by(authors, author_id)
    log = read_message_log(spark, table_path(tables_dir, "message_log"))
    store(erasure.without_messages(messages, keys), table_path(out_dir, "messages"))
    # An author's rows go even where others are named for the same message.
    store(authors.where(~F.col("author_id").eqNullSafe(F.lit(author_id))), table_path(out_dir, "message_authors"))
    return store(erasure.log_without(log, messages, keys, CHANNEL), table_path(out_dir, "message_log"))


AUTHOR_ERASURE_SQL = """
SELECT log_date, log_text FROM message_log l
WHERE NOT EXISTS (
    SELECT 1 FROM messages m JOIN message_authors a USING (channel, message_id)
    WHERE a.author_id = 7900000000 AND channel = 'muenzkai_de'
      AND strftime(m.sent_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') = l.log_date
      AND trim(m.text, E' \\t\\r\\n') = trim(l.log_text, E' \\t\\r\\n') AND trim(l.log_text, E' \\t\\r\\n') <> ''
)
"""
