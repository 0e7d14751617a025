"""Support-desk and community-channel analytics on Spark.

Ticket reports (hourly backlog, resolution KPIs and their per-ticket
metrics), channel-message selection and a keyword log that grows by
appending only rows it does not hold yet.  Every operator is a function
from DataFrames to a DataFrame built from Spark's own expressions; jobs in
``deskpulse.plans`` and ``deskpulse.streaming`` tie them to stored tables.
"""

__all__ = ["schemas", "session"]
