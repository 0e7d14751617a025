"""Declared schemas of the stored tables; nothing is inferred from data."""

from pyspark.sql import types as T

TICKET_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("value_status", T.StringType()),
        T.StructField("updater_id", T.LongType()),
    ]
)

# Message versions as fetched from the chat service; times are UTC instants.
MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CHANNELS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

SYNC_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("front_end", T.StringType()),
        T.StructField("last_day", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)

# The keyword log: two text cells per row, exactly as a spreadsheet holds them.
LOG_COLUMNS = ("log_date", "log_text")
# Spreadsheet headings of the two log columns.
LOG_HEADINGS = ("Date", "BTC Messages")
MESSAGE_LOG = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])
