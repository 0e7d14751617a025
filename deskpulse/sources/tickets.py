"""The help-desk ticket event export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.schemas import TICKET_EVENTS


def scan_ticket_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read ticket events with their declared schema.

    Rows come back as stored: repeats stay, NULLs stay, statuses keep their
    case and spaces.  Filters and projections applied later reach the
    Parquet scan, so a report reads only the columns and row groups it needs.
    """
    return spark.read.format(fmt).schema(TICKET_EVENTS).load(path)


def read_ticket_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of ticket events: a heading line, times as text.

    Columns are found by position and typed as in ``scan_ticket_events``.  An
    unquoted empty field is NULL and a quoted one the empty string.  Statuses
    keep case, spaces, quotes and line breaks.  Times keep their clock time in
    any session zone; a value that is no number or time raises.
    """
    cells = T.StructType([T.StructField(f.name, T.StringType()) for f in TICKET_EVENTS])
    # The reader takes both kinds of empty field for NULL unless its NULL
    # marker is something else, here a word that no export contains.
    rows = (
        spark.read.schema(cells)
        .options(header=True, multiLine=True, quote='"', escape='"', emptyValue="", nullValue=uuid.uuid4().hex)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TICKET_EVENTS])
