"""Jobs on cleaned ticket events and on the history of ticket statuses.

The ``*_SQL`` constants state each result independently in DuckDB SQL over the
same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import backlog, history, resolution
from deskpulse.operators.resolution import ticket_first_reply
from deskpulse.plans.ticket_reports import PERIOD_END, REPORT_HOURS, SNAPSHOT_FIRST_DAY, SNAPSHOT_LAST_DAY
from deskpulse.session import fresh_path, store, table_path, use_utc
from deskpulse.sources.tickets import read_ticket_csv, scan_ticket_events


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_ticket_events(spark, table_path(tables_dir, "ticket_events"))


def ticket_events_cleaned(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every event once, with a clean status or the reason no report can use it.

    Accepted and rejected events are written apart, as the partitions
    ``accepted=true`` and ``accepted=false`` of the table.
    """
    path = out_path or fresh_path(spark, "ticket_events_cleaned")
    cleaned = history.clean_events(_events(spark, tables_dir)).withColumn("accepted", F.col("reason").isNull())
    cleaned.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path).drop("accepted")


TICKET_EVENTS_CLEANED_SQL = """
WITH one AS (
    SELECT DISTINCT ON (event_id) *, replace(translate(trim(value_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'), 'on-hold', 'hold') AS s
    FROM ticket_events
), judged AS (
    SELECT *, CASE WHEN created_at IS NULL THEN 'no_time' WHEN s IS NULL OR s = '' THEN 'no_status'
                   WHEN s NOT IN ('new', 'open', 'pending', 'hold', 'solved', 'closed') THEN 'unknown_status' END AS reason
    FROM one
)
SELECT event_id, ticket_id, created_at, CASE WHEN reason IS NULL THEN s ELSE value_status END AS value_status,
       updater_id, reason
FROM judged
"""


def ticket_status_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every unbroken period of every ticket in one status, written as a table."""
    periods = history.status_history(_events(spark, tables_dir))
    return store(periods, out_path or fresh_path(spark, "ticket_status_history"))


_HISTORY_SQL = """
WITH r AS (
    SELECT ticket_id, created_at, arg_max(value_status, event_id) AS value_status FROM ticket_events
    WHERE created_at IS NOT NULL AND value_status IS NOT NULL GROUP BY ALL
), c AS (
    SELECT * FROM r
    QUALIFY value_status IS DISTINCT FROM lag(value_status) OVER (PARTITION BY ticket_id ORDER BY created_at)
), h AS (
    SELECT ticket_id, value_status, created_at AS valid_from,
           lead(created_at) OVER (PARTITION BY ticket_id ORDER BY created_at) AS valid_to
    FROM c
)
"""

TICKET_STATUS_HISTORY_SQL = (
    _HISTORY_SQL + "SELECT *, date_diff('microsecond', valid_from, valid_to) / 6e7 AS minutes FROM h"
)


def backlog_age_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At 00:00 and 07:00 of each day, how long tickets in 'open' or 'new' have been in that status."""
    instants = backlog.snapshot_instants(SNAPSHOT_FIRST_DAY, SNAPSHOT_LAST_DAY, REPORT_HOURS)
    ages = history.backlog_age(history.status_history(_events(spark, tables_dir)), instants)
    return ages.orderBy("Date", "value_status")


BACKLOG_AGE_BY_STATUS_SQL = (
    _HISTORY_SQL
    + """, g AS (
    SELECT t + to_hours(o) AS instant, s AS value_status
    FROM range(TIMESTAMP '2024-04-15', TIMESTAMP '2024-05-01', INTERVAL 1 DAY) d(t),
         (VALUES (0), (7)) hours(o), (VALUES ('open'), ('new')) statuses(s)
), a AS (
    SELECT instant, g.value_status, date_diff('microsecond', valid_from, instant) / 3.6e9 AS age
    FROM g LEFT JOIN h ON h.value_status = g.value_status AND valid_from <= instant
                      AND (valid_to > instant OR valid_to IS NULL)
)
SELECT strftime(instant, '%Y-%m-%d %H:%M:%S') AS "Date", value_status, count(age) AS tickets,
       median(age) AS median_hours, max(age) AS max_hours
FROM a GROUP BY ALL ORDER BY ALL
"""
)


def ticket_status_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tickets move from status to status, over cleaned events."""
    return history.status_flow(history.judge_events(_events(spark, tables_dir)).where("reason IS NULL"))


TICKET_STATUS_FLOW_SQL = """
WITH e AS (
    SELECT DISTINCT ticket_id, event_id, created_at,
           replace(lower(trim(value_status, ' ')), 'on-hold', 'hold') AS status
    FROM ticket_events WHERE created_at IS NOT NULL
), r AS (
    SELECT ticket_id, created_at, arg_max(status, event_id) AS status FROM e
    WHERE status IN ('new', 'open', 'pending', 'hold', 'solved', 'closed') GROUP BY ALL
), p AS (
    SELECT * FROM r QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY ticket_id ORDER BY created_at)
), m AS (
    SELECT ticket_id, status AS from_status, lead(status) OVER w AS to_status,
           date_diff('microsecond', created_at, lead(created_at) OVER w) / 6e7 AS minutes
    FROM p WINDOW w AS (PARTITION BY ticket_id ORDER BY created_at)
    UNION ALL
    SELECT ticket_id, NULL, arg_min(status, created_at), NULL FROM p GROUP BY ticket_id
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT ticket_id) AS tickets, median(minutes) AS median_minutes
FROM m GROUP BY ALL
"""


def backlog_at_ticket_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket, how many others were open or new when it came in, and how soon it got its first reply."""
    events = _events(spark, tables_dir)
    busy = resolution.busy_tickets(events)
    replies = ticket_first_reply(events, busy=busy).select("ticket_id", "first_reply_time_minutes")
    return history.arrival_backlog(events, busy=busy).join(replies, "ticket_id", "left")


BACKLOG_AT_TICKET_ARRIVAL_SQL = (
    _HISTORY_SQL
    + """, a AS (
    SELECT ticket_id, min(created_at) AS arrived_at FROM ticket_events
    WHERE value_status = 'new' AND created_at IS NOT NULL GROUP BY ALL
), f AS (
    SELECT n.ticket_id, min(date_diff('microsecond', n.created_at, r.created_at)) / 6e7 AS first_reply_time_minutes
    FROM ticket_events n JOIN ticket_events r
      ON r.ticket_id = n.ticket_id AND r.created_at > n.created_at AND r.updater_id <> n.updater_id
    WHERE n.value_status = 'new' GROUP BY ALL
), b AS (
    SELECT a.ticket_id, count(*) AS backlog FROM a JOIN h
      ON h.ticket_id <> a.ticket_id AND value_status IN ('open', 'new')
     AND valid_from <= arrived_at AND (valid_to > arrived_at OR valid_to IS NULL)
    GROUP BY ALL
)
SELECT ticket_id, arrived_at, coalesce(backlog, 0) AS backlog, first_reply_time_minutes
FROM a LEFT JOIN b USING (ticket_id) LEFT JOIN f USING (ticket_id)
"""
)


def unanswered_tickets(spark: SparkSession, tables_dir: str, now: str = PERIOD_END) -> DataFrame:
    """The support team's queue at ``now``: waiting tickets without a known answer, longest waiting first."""
    return resolution.unanswered_tickets(_events(spark, tables_dir), now)


UNANSWERED_TICKETS_SQL = """
WITH e AS (
    SELECT * FROM ticket_events WHERE created_at <= TIMESTAMP '2024-04-30 23:59:59'
), s AS (
    SELECT DISTINCT ON (ticket_id) ticket_id, value_status FROM e WHERE value_status IS NOT NULL
    ORDER BY ticket_id, created_at DESC, event_id DESC
), n AS (
    SELECT ticket_id, min(created_at) AS created_at FROM e WHERE value_status = 'new' GROUP BY ALL
)
SELECT ticket_id, value_status, created_at,
       date_diff('microsecond', created_at, TIMESTAMP '2024-04-30 23:59:59') / 6e7 AS waiting_minutes
FROM s JOIN n USING (ticket_id)
WHERE value_status IN ('new', 'open', 'hold') AND ticket_id NOT IN (
    SELECT a.ticket_id FROM e a JOIN e b
      ON a.ticket_id = b.ticket_id AND b.created_at > a.created_at AND b.updater_id <> a.updater_id
    WHERE a.value_status = 'new')
ORDER BY waiting_minutes DESC, ticket_id
"""


def ticket_resolution_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tickets really take: the share unresolved after each span of minutes."""
    return resolution.resolution_survival(_events(spark, tables_dir))


TICKET_RESOLUTION_SURVIVAL_SQL = """
WITH n AS (
    SELECT ticket_id, min(created_at) AS start FROM ticket_events WHERE value_status = 'new' GROUP BY ALL
), r AS (
    SELECT ticket_id, max(created_at) AS solved_at FROM ticket_events JOIN n USING (ticket_id)
    WHERE value_status IN ('solved', 'closed') AND created_at >= start GROUP BY ALL
), t AS (
    SELECT solved_at IS NOT NULL AS is_solved,
           date_diff('microsecond', start, coalesce(solved_at, (SELECT max(created_at) FROM ticket_events))) // 60000000 AS m
    FROM n LEFT JOIN r USING (ticket_id) WHERE start IS NOT NULL
), c AS (
    SELECT m, count(*) FILTER (is_solved) AS resolved, sum(count(*)) OVER (ORDER BY m DESC) AS at_risk FROM t GROUP BY m
)
SELECT m AS minutes, at_risk::BIGINT AS at_risk, resolved, product(1 - resolved / at_risk) OVER (ORDER BY m) AS unresolved_share
FROM c WHERE resolved > 0 ORDER BY m
"""


def ticket_export_csv_load(spark: SparkSession, export_path: str, out_path: str | None = None) -> DataFrame:
    """Load a help-desk CSV export into a typed ticket table and return it read back."""
    use_utc(spark)
    return store(read_ticket_csv(spark, export_path), out_path or fresh_path(spark, "ticket_events"))
