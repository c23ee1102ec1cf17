"""Streaming loads. Each checkpoints its progress and produces the same table regardless of stops and restarts."""

from loadbay.streaming.arrivals import ArrivalAudit
from loadbay.streaming.loads import (
    append_stream,
    await_streams,
    stream_delimited,
    stream_parquet,
    upsert_stream,
)

__all__ = [
    "ArrivalAudit",
    "append_stream",
    "await_streams",
    "stream_delimited",
    "stream_parquet",
    "upsert_stream",
]
