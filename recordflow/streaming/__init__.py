"""Structured Streaming loads and stateful status tables."""

from recordflow.streaming.ingest import StreamLoad, stream_line_files, stream_messages
from recordflow.streaming.status import StatusUpsert
from recordflow.streaming.windows import HourlyCounts

__all__ = ["HourlyCounts", "StatusUpsert", "StreamLoad", "stream_line_files", "stream_messages"]
