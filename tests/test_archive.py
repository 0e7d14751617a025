import datetime as dt
import json
import random
from itertools import combinations
from math import log

import pytest

from deskpulse.operators.shifts import steady_runs
from deskpulse.plans import message_reports as mr
from deskpulse.sources.chat_pages import load_chat_pages
from tests.helpers import duck, rows, same_bag


def cheapest_cut(counts):
    """The best cut among all possible ones."""
    n = len(counts)
    noise = sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / (2 * (n - 1)) if n > 1 else 0
    found = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = 3 * log(n) * noise * (k + 1)
            for a, b in zip(edges, edges[1:]):
                mean = sum(counts[a:b]) / (b - a)
                cost += sum((c - mean) ** 2 for c in counts[a:b])
            found.append((round(cost, 6), k, edges[:-1], list(zip(edges, edges[1:]))))
    return min(found)[-1]


def test_runs_equal_the_cheapest_of_all_cuts():
    draw = random.Random(1)
    series = [[draw.choice([0, 1, 9, 30])] * draw.randint(1, 4) + [draw.randrange(12) for _ in range(draw.randrange(7))] for _ in range(60)]
    for counts in [[3], [2, 2, 2, 2], [0, 5], [0, 1, 0, 1, 0, 1, 0], [1, 2, 1, 30, 31, 30, 30], *series]:
        assert steady_runs(counts) == cheapest_cut(counts), counts
    assert steady_runs([]) == []


def test_planted_shift_is_found_and_flat_series_is_one_run():
    draw = random.Random(2)
    flat = [draw.randint(18, 22) for _ in range(60)]
    assert steady_runs(flat) == [(0, 60)]
    assert steady_runs(flat[:25] + [c + 15 for c in flat[25:]]) == [(0, 25), (25, 60)]


def test_shifts_cover_every_day_once(spark, odd):
    runs = mr.keyword_activity_shifts(spark, odd).collect()
    days = "SELECT channel, count(DISTINCT CAST(sent_at AT TIME ZONE 'UTC' AS DATE)) FROM messages GROUP BY 1"
    covered = {}
    for r in sorted(runs):
        assert r.from_day > covered.get(r.channel, (dt.date.min, 0))[0]
        covered[r.channel] = (r.to_day, covered.get(r.channel, (None, 0))[1] + r.days)
    assert {c: n for c, (_, n) in covered.items()} == dict(duck(odd, days))


@pytest.mark.parametrize("which", ["sf0_01", "odd"])
def test_erased_author_leaves_nothing(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    once = mr.author_erasure(spark, folder, out_dir=f"{scratch}/once")
    assert same_bag(once, duck(folder, mr.AUTHOR_ERASURE_SQL))
    assert spark.read.parquet(f"{scratch}/once/message_authors.parquet").where(f"author_id = {mr.ERASED_AUTHOR}").count() == 0
    written = f"FROM messages JOIN message_authors USING (channel, message_id) WHERE author_id = {mr.ERASED_AUTHOR}"
    [(theirs,)] = duck(folder, f"SELECT count(*) FROM messages SEMI JOIN (SELECT DISTINCT channel, message_id {written}) USING (channel, message_id)")
    [(everything,)] = duck(folder, "SELECT count(*) FROM messages")
    assert theirs > 0
    assert spark.read.parquet(f"{scratch}/once/messages.parquet").count() == everything - theirs
    assert same_bag(mr.author_erasure(spark, f"{scratch}/once"), rows(once))
    assert same_bag(mr.author_erasure(spark, folder, author_id=-1), duck(folder, "SELECT * FROM message_log"))


def test_pages_are_loaded_once(spark, scratch):
    # Made-up pages with every kind of text and time that a message can have.
    def page(name, *messages):
        with open(f"{scratch}/{name}.json", "a", encoding="utf-8") as file:
            keys = ("id", "date", "edit_date", "text", "fetched_at")
            file.write(json.dumps({"channel": "c", "messages": [dict(zip(keys, m, strict=True)) for m in messages]}) + "\n")

    first, second = "2024-04-01 10:00:00+00:00", "2024-04-01 12:00:00.000250+00:00"
    page("a", (1, first, None, 'a "b"\n\tc 🙂 ', first), (2, first, None, "", first), (3, first, second, None, second))
    archive = f"{scratch}/archive"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert load_chat_pages(spark, f"{scratch}/*.json", archive).count() == 3
        page("b", (1, first, None, 'a "b"\n\tc 🙂 ', first), (1, first, second, "new", second))
        loaded = load_chat_pages(spark, f"{scratch}/*.json", archive)
        assert spark.read.parquet(f"{archive}/versions").count() == 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((r.message_id, str(r.fetched_at.astimezone(dt.timezone.utc)), r.text, r.edited_at is None) for r in loaded.collect())
    assert got == [
        (1, first, 'a "b"\n\tc 🙂 ', True), (1, second, "new", False), (2, first, "", True), (3, second, None, False),
    ]
