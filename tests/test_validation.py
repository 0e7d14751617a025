import datetime as dt

from deskpulse.operators import keywords as kw
from deskpulse.operators.requests import request_bounds
from deskpulse.schemas import MESSAGE_LOG, SYNC_REQUESTS

AT = dt.datetime(2024, 4, 20, 9, 30, 15)


def test_request_bounds_edge_cases(spark):
    # Typed answers as users might enter them; all made up for the test.
    data = [
        (1, AT, "cmd", "y", None, None),
        (2, AT, "cmd", "Y", None, None),
        (3, AT, "cmd", " y", None, None),
        (4, AT, "cmd", "yes", "2024-04-10", "2024-04-12"),
        (5, AT, "cmd", "n", "2024-4-5", "2024-04-05"),
        (6, AT, "cmd", "n", "2024-04-31", "2024-05-01"),
        (7, AT, "cmd", "", " 2024-04-15", "2024-04-16"),
        (8, AT, "cmd", "n", "15.04.2024", "2024-04-16"),
        (9, AT, "cmd", "n", "2024/04/15", "2024-04-16"),
        (10, AT, "cmd", "n", "2024-04-16", "2024-04-15"),
        (11, AT, "web", "true", None, None),
        (12, AT, "web", "false", "2024-04-15", "2024-04-15"),
        (13, AT, "web", "True", "2024-04-15", "2024-04-16"),
        (14, AT, "cmd", "n", "2024-02-29", "2024-03-01"),
        (15, AT, "cmd", "n", "2023-02-29", "2023-03-01"),
    ]
    got = {
        r.run_id: (r.mode, r.status, r.start_at, r.end_at)
        for r in request_bounds(spark.createDataFrame(data, SYNC_REQUESTS)).collect()
    }
    day_before = dt.datetime(2024, 4, 19)
    assert got[1] == ("last_day", "ok", day_before, AT)
    assert got[2] == ("last_day", "ok", day_before, AT)
    assert got[3][:2] == ("range", "invalid_date")
    assert got[4] == ("range", "ok", dt.datetime(2024, 4, 10), dt.datetime(2024, 4, 12))
    assert got[5] == ("range", "ok", dt.datetime(2024, 4, 5), dt.datetime(2024, 4, 5))
    for run in (6, 7, 8, 9, 15):
        assert got[run] == ("range", "invalid_date", None, None), run
    assert got[10] == ("range", "reversed", None, None)
    assert got[11] == ("last_day", "ok", day_before, AT)
    assert got[12] == ("range", "ok", dt.datetime(2024, 4, 15), dt.datetime(2024, 4, 15, 23, 59, 59, 999999))
    assert got[13] == ("range", "ok", dt.datetime(2024, 4, 15), dt.datetime(2024, 4, 16, 23, 59, 59, 999999))
    assert got[14][1] == "ok"


def test_log_validation_edge_cases(spark):
    # Hand-typed and damaged log cells, made up for the test.
    data = [
        ("2024-04-12 09:30:00", "fine btc"),
        ("2024-04-12 09:30", "short time"),
        ("12.04.2024 09:30:00", "other form"),
        ("2024-02-30 10:00:00", "no such day"),
        ("2024-04-12 24:00:00", "hour 24"),
        ("2024-04-12T09:30:00", "letter T"),
        (" 2024-04-12 09:30:00", "leading space"),
        ("Date", "BTC Messages"),
        ("Date", "other"),
        ("", "empty date"),
        (None, "null date"),
        ("2024-04-12 09:30:00", ""),
        ("2024-04-12 09:30:00", "   "),
        (None, None),
    ]
    got = [
        (r.log_text, r.reason)
        for r in kw.classify_log_rows(spark.createDataFrame(data, MESSAGE_LOG)).collect()
    ]
    assert dict(got) == {
        "fine btc": None,
        "short time": "bad_date",
        "other form": "bad_date",
        "no such day": "bad_date",
        "hour 24": "bad_date",
        "letter T": "bad_date",
        "leading space": "bad_date",
        "BTC Messages": "header",
        "other": "bad_date",
        "empty date": "incomplete",
        "null date": "incomplete",
        "": "incomplete",
        "   ": None,
        None: "incomplete",
    }
