"""Text predicates and formats of the keyword log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the log's date cells: the post time to the second.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_filled(c: Column | str) -> Column:
    """Neither NULL nor empty; text of blanks counts as filled."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Filled text whose lower-cased form contains ``keyword`` as a plain substring.

    The keyword is a literal, never a pattern: 'wBTC' and '#btc' match 'btc',
    while 'Bitcoin' and look-alike letters from other scripts do not.
    """
    text = _col(text)
    return is_filled(text) & F.lower(text).contains(F.lit(keyword.lower()))


def log_time_text(ts: Column | str) -> Column:
    """A post time as the log writes it, 'YYYY-MM-DD HH:MM:SS'."""
    return F.date_format(_col(ts), LOG_TIME_FORMAT)
