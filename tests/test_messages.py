import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import keywords as kw
from deskpulse.plans import message_reports as mr
from deskpulse.schemas import MESSAGES
from deskpulse.sources.messages import current_messages
from tests.helpers import duck, rows, same_bag

UTC = dt.timezone.utc
FETCH = dt.datetime(2024, 5, 1, tzinfo=UTC)

# Hand-made messages of one channel and a neighbour; all text is invented.
GOLDEN = [
    (1, "main", "2024-04-14 23:59:59", "btc too early"),
    (2, "main", "2024-04-15 00:00:00", "BTC at midnight"),
    (3, "main", "2024-04-15 09:00:00", None),
    (4, "main", "2024-04-15 09:30:00", ""),
    (5, "main", "2024-04-15 10:00:00", "Bitcoin only"),
    (6, "main", "2024-04-15 11:00:00", "wBtc pool"),
    (7, "main", "2024-04-15 11:00:00", "wBtc pool"),
    (8, "other", "2024-04-15 12:00:00", "btc elsewhere"),
    (9, "main", "2024-04-16 00:00:00", "BTC at midnight"),
    (10, "main", "2024-04-16 18:00:00", ' Grüße, "btc"\nZeile 2 '),
    (11, "main", "2024-04-17 00:00:00", "btc next day"),
]


def golden_versions(spark, data=GOLDEN):
    typed = [
        (i, ch, dt.datetime.fromisoformat(s).replace(tzinfo=UTC), None, t, FETCH) for i, ch, s, t in data
    ]
    return spark.createDataFrame(typed, MESSAGES)


def _ids(df, spark):
    """Map selected log rows back to message ids via (date, text)."""
    return [r.message_id for r in df.collect()]


def _select(spark, bounds):
    cur = current_messages(golden_versions(spark)).where(F.col("channel") == "main")
    sel = cur if bounds is None else kw.filter_bounds(cur, bounds)
    sel = kw.filter_keyword(sel, "btc")
    return sorted(r.message_id for r in sel.collect())


def test_range_modes(spark):
    assert _select(spark, None) == [1, 2, 6, 7, 9, 10, 11]
    assert _select(spark, kw.Bounds.range_to_midnight("2024-04-15", "2024-04-16")) == [2, 6, 7, 9]
    assert _select(spark, kw.Bounds.whole_days("2024-04-15", "2024-04-16")) == [2, 6, 7, 9, 10]
    assert _select(spark, kw.Bounds.range_to_midnight("2024-04-15", "2024-04-15")) == [2]
    assert _select(spark, kw.Bounds.last_day(dt.datetime(2024, 4, 17, 6))) == [9, 10, 11]


def test_reversed_range_raises():
    with pytest.raises(ValueError):
        kw.Bounds.range_to_midnight("2024-04-16", "2024-04-15")
    with pytest.raises(ValueError):
        kw.Bounds.whole_days("2024-04-16", "2024-04-15")


def test_cursor_page(spark):
    versions = golden_versions(spark).where(F.col("channel") == "main")
    page = kw.messages_before_cursor(versions, offset_id=10, limit=3)
    assert [r.message_id for r in page.collect()] == [9, 7, 6]


def test_cursor_pages_continue_without_gaps(spark, sf0_01):
    first = mr.messages_before_cursor(spark, sf0_01, 0, 100).collect()
    second = mr.messages_before_cursor(spark, sf0_01, first[-1].message_id, 100).collect()
    both = [r.message_id for r in first + second]
    expected = [
        r[0]
        for r in duck(
            sf0_01,
            "SELECT DISTINCT message_id FROM messages WHERE channel = 'muenzkai_de' ORDER BY 1 DESC LIMIT 200",
        )
    ]
    assert both == expected


def test_current_versions_take_latest_fetch(spark):
    early = dt.datetime(2024, 4, 20, tzinfo=UTC)
    late = dt.datetime(2024, 4, 21, tzinfo=UTC)
    sent = dt.datetime(2024, 4, 19, tzinfo=UTC)
    data = [
        (1, "main", sent, None, "first btc", early),
        (1, "main", sent, late, "edited", late),
        (1, "main", sent, late, "edited", late),
        (1, "other", sent, None, "same id elsewhere", early),
    ]
    cur = current_messages(spark.createDataFrame(data, MESSAGES))
    got = sorted((r.channel, r.text) for r in cur.collect())
    assert got == [("main", "edited"), ("other", "same id elsewhere")]


def test_keyword_is_literal_and_case_blind(spark):
    texts = ["BTC", "#btc", "wBTC", "BTC/EUR", "Bitcoin", "ＢＴＣ", "ВТС", "B​TC", "b t c", "b.c", "   ", ""]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    got = [r.text for r in df.where(kw.contains_keyword("text", "btc")).collect()]
    assert got == ["BTC", "#btc", "wBTC", "BTC/EUR"]
    assert [r.text for r in df.where(kw.contains_keyword("text", "b.c")).collect()] == ["b.c"]


ORACLE_CASES = [
    ("channel_messages_current", mr.channel_messages_current, mr.CHANNEL_MESSAGES_CURRENT_SQL),
    ("keyword_matches_range", mr.keyword_matches_range, mr.KEYWORD_MATCHES_RANGE_SQL),
    ("keyword_matches_whole_days", mr.keyword_matches_whole_days, mr.KEYWORD_MATCHES_WHOLE_DAYS_SQL),
    ("keyword_matches_last_day", mr.keyword_matches_last_day, mr.KEYWORD_MATCHES_LAST_DAY_SQL),
    ("keyword_matches_by_day", mr.keyword_matches_by_day, mr.KEYWORD_MATCHES_BY_DAY_SQL),
    ("messages_before_cursor", mr.messages_before_cursor, mr.MESSAGES_BEFORE_CURSOR_SQL),
    ("edited_message_versions", mr.edited_message_versions, mr.EDITED_MESSAGE_VERSIONS_SQL),
    ("keyword_log_newest_first", mr.keyword_log_newest_first, mr.KEYWORD_LOG_NEWEST_FIRST_SQL),
    ("keyword_log_duplicates", mr.keyword_log_duplicates, mr.KEYWORD_LOG_DUPLICATES_SQL),
    ("keyword_log_validation", mr.keyword_log_validation, mr.KEYWORD_LOG_VALIDATION_SQL),
    ("sync_request_bounds", mr.sync_request_bounds, mr.SYNC_REQUEST_BOUNDS_SQL),
    ("keyword_sync_unseen_rows", mr.keyword_sync_unseen_rows, mr.KEYWORD_SYNC_UNSEEN_ROWS_SQL),
    ("keyword_sync_counts", mr.keyword_sync_counts, mr.KEYWORD_SYNC_COUNTS_SQL),
    ("keyword_log_coverage_by_day", mr.keyword_log_coverage_by_day, mr.KEYWORD_LOG_COVERAGE_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf0_01", "odd"])
def test_against_duckdb(spark, request, name, job, sql, which):
    folder = request.getfixturevalue(which)
    assert same_bag(job(spark, folder), duck(folder, sql))


ORDERED = [
    ("keyword_matches_range", mr.keyword_matches_range, mr.KEYWORD_MATCHES_RANGE_SQL),
    ("keyword_matches_whole_days", mr.keyword_matches_whole_days, mr.KEYWORD_MATCHES_WHOLE_DAYS_SQL),
    ("messages_before_cursor", mr.messages_before_cursor, mr.MESSAGES_BEFORE_CURSOR_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_order_matches(spark, sf0_01, name, job, sql):
    assert rows(job(spark, sf0_01)) == rows(duck(sf0_01, sql))


def test_log_newest_first_order(spark, odd):
    got = [r.log_date for r in mr.keyword_log_newest_first(spark, odd).collect()]
    filled = [d for d in got if d]
    assert filled == sorted(filled, reverse=True)
    assert all(not d for d in got[len(filled):])


def test_log_duplicates_law(spark, odd):
    dup = mr.keyword_log_duplicates(spark, odd)
    extra = dup.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    log = mr._log(spark, odd)
    assert extra == log.count() - log.distinct().count()


def test_validation_partition(spark, odd):
    bad = mr.keyword_log_validation(spark, odd)
    log = mr._log(spark, odd)
    passing = kw.classify_log_rows(log).where("reason IS NULL").count()
    assert bad.count() + passing == log.count()


def test_counts_equal_unseen_rows(spark, odd):
    counts = mr.keyword_sync_counts(spark, odd).first()
    assert counts.added == mr.keyword_sync_unseen_rows(spark, odd).count()
    assert 0 <= counts.added <= counts.matched


def test_by_day_law(spark, sf0_01):
    by_day = mr.keyword_matches_by_day(spark, sf0_01)
    total = by_day.where(
        (F.col("channel") == "muenzkai_de") & F.col("day").between("2024-04-15", "2024-04-30")
    ).agg(F.sum("matches")).first()[0]
    assert total == mr.keyword_matches_whole_days(spark, sf0_01).count()


def test_approx_texts_within_bound(spark, sf0_01):
    got = {r.day: r for r in mr.approx_distinct_keyword_texts_by_day(spark, sf0_01).collect()}
    exact = duck(
        sf0_01,
        mr._CURRENT_CTE
        + "SELECT CAST(sent_utc AS DATE), count(*), count(DISTINCT log_text) FROM hits GROUP BY 1",
    )
    assert set(got) == {d for d, _, _ in exact}
    for d, n, texts in exact:
        assert got[d].matches == n
        assert abs(got[d].texts_estimate - texts) <= 0.05 * texts


def test_matches_from_archive_equal_matches_from_versions(spark, odd, scratch):
    import os

    from deskpulse.plans import upserts
    from deskpulse.sources.messages import scan_messages

    archive = os.path.join(scratch, "archive")
    upserts.merge_into_archive(spark, archive, scan_messages(spark, os.path.join(odd, "messages.parquet")))
    for job in (mr.keyword_matches_range, mr.keyword_matches_whole_days, mr.keyword_matches_last_day):
        assert rows(job(spark, odd, archive_path=archive)) == rows(job(spark, odd))


def test_coverage_agrees_with_sync_counts(spark, odd):
    cov = mr.keyword_log_coverage_by_day(spark, odd).where(F.col("day").between("2024-04-15", "2024-04-29"))
    whole = mr.keyword_log_coverage_by_day(spark, odd).where(F.col("day") == "2024-04-30").collect()
    counts = mr.keyword_sync_counts(spark, odd).first()
    # The terminal range also holds 2024-04-30 00:00:00 exactly, so compare
    # the days fully inside it and bound the last one.
    inside = cov.agg(F.sum("matches"), F.sum("missing")).first()
    assert inside[0] <= counts.matched <= inside[0] + (whole[0].matches if whole else 0)
    assert inside[1] <= counts.added <= inside[1] + (whole[0].missing if whole else 0)
