"""The keyword log: a stored two-column table of (post time text, message text).

The log only ever grows by appends.  Rows are never rewritten, so a run that
fails after its append committed can simply be repeated: the repeat finds
nothing new.  Plain Parquet has no transactions, so one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.schemas import LOG_COLUMNS, LOG_HEADINGS, MESSAGE_LOG


def _check_log_schema(schema: T.StructType, path: str) -> None:
    found = [(f.name, f.dataType) for f in schema.fields]
    wanted = [(c, T.StringType()) for c in LOG_COLUMNS]
    if found != wanted:
        names = ", ".join(f"{n} {t.simpleString()}" for n, t in found)
        raise ValueError(f"keyword log at {path} has columns ({names}); expected log_date, log_text")


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Every stored log row as text; fails unless the columns are exactly the log's two."""
    df = spark.read.parquet(path)
    _check_log_schema(df.schema, path)
    return df


def ensure_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Open the log at ``path``, creating an empty one first if there is none.

    An existing table with other columns is an error: its rows are never
    pushed down or reinterpreted.
    """
    try:
        return read_message_log(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    spark.createDataFrame([], MESSAGE_LOG).write.mode("ignore").parquet(path)
    return read_message_log(spark, path)


def append_log_rows(rows: DataFrame, path: str) -> int:
    """Append ``rows`` to the log and return how many were written.

    The count is an observed metric of the write itself, so the rows are
    computed once.
    """
    counted = Observation("log_append")
    rows.select(*LOG_COLUMNS).observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(
        "append"
    ).parquet(path)
    return int(counted.get.get("rows", 0) or 0)


def newest_first_order(date_col: str = "log_date", text_col: str = "log_text") -> list[Column]:
    """Sort keys of the log as users see it: date text descending, blank dates last.

    The text breaks ties between equal dates, so the order is stable and a
    range sort can split rows that share a date across tasks.
    """
    blank = F.col(date_col).isNull() | (F.col(date_col) == F.lit(""))
    return [blank.asc(), F.col(date_col).desc(), F.col(text_col).asc()]


# Options that keep every character of a cell through a CSV round trip:
# quotes are doubled, outer spaces are kept, NULL is an empty field and the
# empty string a quoted one.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_log_csv(log: DataFrame, path: str, single_file: bool = True) -> None:
    """Write the log as spreadsheet-style CSV: a header line, then rows newest first.

    With ``single_file`` one task sorts and writes all rows into one file, as
    a spreadsheet import wants.  Without it each range of the
    sort is written by its own task, and the part files in name order hold
    the rows newest first.
    """
    sheet = log.select(
        F.col(LOG_COLUMNS[0]).alias(LOG_HEADINGS[0]), F.col(LOG_COLUMNS[1]).alias(LOG_HEADINGS[1])
    )
    order = newest_first_order(*LOG_HEADINGS)
    sheet = sheet.repartition(1).sortWithinPartitions(*order) if single_file else sheet.orderBy(*order)
    writer = sheet.write.mode("errorifexists")
    for key, value in _CSV_OPTIONS.items():
        if value is not None:
            writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(path)


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported log back: the header line is skipped, cells keep every character."""
    sheet_schema = T.StructType([T.StructField(h, T.StringType()) for h in LOG_HEADINGS])
    reader = spark.read.schema(sheet_schema).option("multiLine", "true")
    for key, value in _CSV_OPTIONS.items():
        if value is not None and key != "emptyValue":
            reader = reader.option(key, value)
    # An unquoted empty field is NULL and a quoted one the empty string.  The
    # reader maps both to its nullValue unless that differs from "", so it
    # gets a random word that no cell can have been written with.
    df = reader.option("emptyValue", "").option("nullValue", uuid.uuid4().hex).csv(path)
    return df.select(
        F.col(LOG_HEADINGS[0]).alias(LOG_COLUMNS[0]), F.col(LOG_HEADINGS[1]).alias(LOG_COLUMNS[1])
    )
