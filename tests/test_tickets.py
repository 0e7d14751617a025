import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import resolution
from deskpulse.schemas import TICKET_EVENTS
from tests.helpers import rows

# Hand-made tickets covering ties, boundaries and odd spellings; all values invented.
GOLDEN = [
    (1, 1, "2024-04-15 00:10:00", "new", 10),
    (2, 1, "2024-04-15 00:40:00", "open", 20),
    (3, 1, "2024-04-15 02:00:00", "pending", 20),
    (4, 1, "2024-04-15 07:10:00", "open", 10),
    (5, 1, "2024-04-15 09:10:00", "solved", 20),
    (6, 1, "2024-04-16 00:10:00", "closed", 30),
    (7, 2, "2024-04-16 07:00:00", "new", 11),
    (8, 2, "2024-04-16 08:00:00", "solved", 20),
    (9, 3, "2024-04-16 07:30:00", "new", 12),
    (10, 3, "2024-04-16 08:29:30", "solved", 20),
    (11, 4, "2024-04-14 07:59:59", "open", 20),
    (12, 4, "2024-04-14 08:00:29", "hold", 20),
    (13, 4, "2024-04-17 13:00:00", "solved", 20),
    (14, 5, "2024-04-30 13:00:00", "new", 13),
    (15, 5, "2024-04-30 13:00:00", "open", 20),
    (16, 5, "2024-04-30 13:05:00", "open", 13),
    (17, 5, "2024-04-30 13:10:00", "open", None),
    (18, 5, "2024-04-30 13:45:00", None, 21),
    (19, 6, "2024-04-18 10:00:00", "new", 14),
    (20, 6, "2024-04-18 11:00:00", "new", 14),
    (21, 6, "2024-04-18 11:05:00", "open", 20),
    (22, 6, "2024-04-19 07:00:00", "solved", 20),
    (23, 7, "2024-05-02 00:15:00", "new", 15),
    (24, 8, "2024-04-20 00:05:00", "Open", 16),
]


def _golden(spark, data=GOLDEN):
    typed = [
        (e, t, dt.datetime.fromisoformat(c) if c else None, s, u) for e, t, c, s, u in data
    ]
    return spark.createDataFrame(typed, TICKET_EVENTS)


def test_golden_metrics(spark):
    m = resolution.ticket_resolution_metrics(_golden(spark))
    got = {r.ticket_id: (r.total_minutes, r.waiting_time_minutes, r.first_reply_time_minutes) for r in m.collect()}
    assert got == {
        1: (1440.0, 420.0, 30.0),
        2: (60.0, None, 60.0),
        3: (59.5, None, 59.5),
        4: (4320.0, 0.5, None),
        5: (1440.0, 10.0, 45.0),
        6: (1260.0, 65.0, 5.0),
        7: (-675.0, None, None),
        8: (24480.0, None, None),
    }


def test_golden_kpis(spark):
    got = rows(resolution.daily_resolution_kpis(_golden(spark)))
    assert got == [
        (dt.date(2024, 4, 16), 750.0, 420.0, 45.0),
        (dt.date(2024, 4, 17), 4320.0, 0.5, None),
        (dt.date(2024, 4, 19), 1260.0, 65.0, 5.0),
        (dt.date(2024, 5, 1), 12960.0, 10.0, 45.0),
    ]


def _pairwise_first_reply(events):
    """Brute force over all pairs: the definition, for small made-up inputs only."""
    a, b = events.alias("a"), events.alias("b")
    pairs = a.join(
        b,
        (F.col("a.ticket_id") == F.col("b.ticket_id"))
        & (F.col("a.created_at") < F.col("b.created_at"))
        & (F.col("a.updater_id") != F.col("b.updater_id")),
    ).where(F.col("a.value_status") == "new")
    gap = F.timestamp_diff("MICROSECOND", F.col("a.created_at"), F.col("b.created_at"))
    return pairs.groupBy(F.col("a.ticket_id").alias("ticket_id")).agg(F.min(gap).alias("first_reply_micros"))


@pytest.mark.parametrize("busy_rows", [0, 10, 200_000])
@pytest.mark.parametrize("bucket_hours", [1, 24, 24 * 400])
def test_first_reply_matches_pairs_on_dense_ties(spark, monkeypatch, bucket_hours, busy_rows):
    monkeypatch.setattr(resolution, "BUSY_ROWS", busy_rows)
    # Generated rows dense with same-instant ties, repeated updaters and NULLs.
    import random

    rnd = random.Random(7)
    data = []
    eid = 0
    base = dt.datetime(2024, 4, 15)
    for ticket in range(60):
        n = rnd.choice([1, 2, 3, 5, 8, 20, 60])
        for _ in range(n):
            eid += 1
            t = base + dt.timedelta(minutes=rnd.choice(range(0, 600, 7)) + ticket)
            if rnd.random() < 0.05:
                t = None
            status = rnd.choice(["new", "new", "open", "hold", None, "solved"])
            upd = rnd.choice([1, 2, 2, 3, None]) if ticket % 3 else rnd.choice([1, 1, 1, 2])
            data.append((eid, ticket, t, status, upd))
    ev = spark.createDataFrame(data, TICKET_EVENTS)
    fast = resolution.ticket_first_reply(ev, bucket=dt.timedelta(hours=bucket_hours)).select(
        "ticket_id", "first_reply_micros"
    )
    assert sorted(rows(fast)) == sorted(rows(_pairwise_first_reply(ev)))


def test_first_reply_across_day_buckets(spark):
    # Made-up tickets whose reply lies several day buckets after the 'new'.
    d = dt.datetime(2024, 4, 10, 10)
    day = dt.timedelta(days=1)
    data = [
        # same updater for three more days, then another one
        (1, 1, d, "new", 1), (2, 1, d + day, "open", 1), (3, 1, d + 2 * day, "open", 1),
        (4, 1, d + 3 * day, "hold", 1), (5, 1, d + 4 * day, "solved", 2),
        # the run ends inside the next bucket
        (6, 2, d, "new", 1), (7, 2, d + day, "open", 1), (8, 2, d + day + dt.timedelta(hours=2), "open", 3),
        # two 'new' rows at one instant by different updaters: any next instant answers
        (9, 3, d, "new", 1), (10, 3, d, "new", 2), (11, 3, d + 2 * day, "open", 1),
        # a mixed instant right after, then a long run
        (12, 4, d, "new", 5), (13, 4, d + day, "open", 5), (14, 4, d + day, "open", 6),
        # never answered by anyone else
        (15, 5, d, "new", 7), (16, 5, d + day, "open", 7), (17, 5, d + 5 * day, "open", 7),
        # NULL updater in between is no reply
        (18, 6, d, "new", 8), (19, 6, d + day, "open", None), (20, 6, d + 2 * day, "open", 9),
    ]
    ev = spark.createDataFrame(data, TICKET_EVENTS)
    fast = resolution.ticket_first_reply(ev).select("ticket_id", "first_reply_micros")
    assert sorted(rows(fast)) == sorted(rows(_pairwise_first_reply(ev)))
    got = dict(rows(fast))
    hour_us = 3_600_000_000
    assert got[1] == 4 * 24 * hour_us
    assert got[2] == 26 * hour_us
    assert got[3] == 48 * hour_us
    assert got[4] == 24 * hour_us
    assert 5 not in got
    assert got[6] == 48 * hour_us


def test_first_responder_of_equal_gaps(spark):
    # Made-up tickets with several replies after the same shortest gap.
    d = dt.datetime(2024, 4, 10, 10)
    hour = dt.timedelta(hours=1)
    data = [
        # two answers at one instant: the smaller event id, but never the asker's own
        (1, 1, d, "new", 1), (2, 1, d + hour, "open", 1), (4, 1, d + hour, "open", 3), (3, 1, d + hour, None, 2),
        # two questions, each answered after an hour: the earlier answer
        (6, 2, d, "new", 1), (9, 2, d + hour, "open", 5), (7, 2, d + 5 * hour, "new", 5), (8, 2, d + 6 * hour, "open", 4),
        # askers of one instant answer each other's question
        (10, 3, d, "new", 1), (11, 3, d, "new", 2), (12, 3, d + hour, "open", 1),
        # nobody else answers
        (13, 4, d, "new", 1), (14, 4, d + hour, "open", 1), (15, 4, d + hour, "open", None),
    ]
    got = resolution.first_responders(spark.createDataFrame(data + data[:4], TICKET_EVENTS))
    assert dict(rows(got)) == {1: 2, 2: 5, 3: 1}
