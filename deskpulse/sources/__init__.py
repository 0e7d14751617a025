"""Readers and writers of the stored tables."""

from deskpulse.sources.message_log import (
    append_log_rows,
    ensure_message_log,
    export_log_csv,
    read_log_csv,
    read_message_log,
)
from deskpulse.sources.messages import current_messages, scan_channels, scan_messages
from deskpulse.sources.requests import scan_sync_requests
from deskpulse.sources.tickets import read_ticket_csv, scan_ticket_events

__all__ = [
    "append_log_rows",
    "current_messages",
    "ensure_message_log",
    "export_log_csv",
    "read_log_csv",
    "read_message_log",
    "read_ticket_csv",
    "scan_channels",
    "scan_messages",
    "scan_sync_requests",
]
