"""Sources and sinks: landing lines, message streams, tables and topics."""

from recordflow.sources.lines import line_table, read_lines
from recordflow.sources.messages import MESSAGE_SCHEMA, publish_lines, read_messages, read_message_log
from recordflow.sources.tables import Warehouse

__all__ = [
    "MESSAGE_SCHEMA",
    "Warehouse",
    "line_table",
    "publish_lines",
    "read_lines",
    "read_message_log",
    "read_messages",
]
