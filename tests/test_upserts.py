import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from deskpulse.plans import upserts
from deskpulse.schemas import MESSAGES
from tests.helpers import duck, rows, same_bag


def _files(root):
    return {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs}


def test_keyword_days_follow_edits_in_any_order(spark, scratch):
    # Made-up versions: an edit takes the keyword out of message 1 and puts it into message 2.
    at = dt.datetime(2024, 4, 1, 10)
    fetch = [at + dt.timedelta(hours=h) for h in range(3)]
    first = [(1, "c", at, None, "btc up", fetch[0]), (2, "c", at, None, "hello", fetch[0])]
    second = [(1, "c", at, fetch[1], "up", fetch[1])]
    third = [(2, "c", at, fetch[2], "hello BTC", fetch[2]), (3, "c", None, None, "btc", fetch[2])]
    channels = spark.createDataFrame([("c", 7, "t", "en")], "channel string, channel_id long, title string, lang string")
    for n, order in enumerate(([first, second, third], [third, first, second, first], [second, second, third, first])):
        path = os.path.join(scratch, f"days-{n}")
        for load in order:
            upserts.apply_keyword_day_load(spark, path, spark.createDataFrame(load, MESSAGES), "btc")
        days = upserts.read_keyword_days(spark, path, channels).select("day", "matches")
        assert set(rows(days)) == {(at.date(), 1), (None, 1)}


def test_archive_merge_keeps_newest_whatever_the_order(spark, sf0_01, scratch):
    from deskpulse.plans.message_reports import CHANNEL

    msgs = spark.read.parquet(os.path.join(sf0_01, "messages.parquet"))
    late, early = msgs.where(F.col("fetched_at") >= "2024-04-20"), msgs.where(F.col("fetched_at") < "2024-04-20")
    path = os.path.join(scratch, "archive")
    upserts.merge_into_archive(spark, path, late)
    upserts.merge_into_archive(spark, path, early)
    upserts.merge_into_archive(spark, path, late)
    got = upserts.read_archive(spark, path).where(F.col("channel") == CHANNEL)
    expected = duck(
        sf0_01,
        "SELECT message_id, channel, sent_at, edited_at, text, fetched_at FROM (SELECT *, row_number() "
        "OVER (PARTITION BY channel, message_id ORDER BY fetched_at DESC) rn FROM messages) "
        f"WHERE rn = 1 AND channel = '{CHANNEL}'",
    )
    assert same_bag(got, expected)
    assert len(rows(got)) == len({r[0] for r in expected})


def test_archive_writes_the_load_alone(spark, sf0_01, scratch):
    msgs = spark.read.parquet(os.path.join(sf0_01, "messages.parquet"))
    path = os.path.join(scratch, "archive_small")
    upserts.merge_into_archive(spark, path, msgs)
    before = rows(upserts.read_archive(spark, path))
    first = _files(path)
    some = msgs.where("message_id % 50 = 0")
    upserts.merge_into_archive(spark, path, some.repartition(40))
    added = [f for f in _files(path) - first if f.endswith(".parquet")]
    assert len(added) <= some.select(F.to_date("sent_at")).distinct().count()
    written = sum(spark.read.parquet(f).count() for f in added)
    assert written == some.select("channel", "message_id").distinct().count()
    assert same_bag(upserts.read_archive(spark, path), before)
