"""Sources and sinks: validated table loaders, raw-file ingest and idempotent writers."""

from pulseboard.sources.tables import (
    FEED_SPEC,
    MESSAGE_SPEC,
    MONITOR_SPEC,
    POINT_SPEC,
    SchemaError,
    Tables,
    conform,
    load_feed,
    load_messages,
    load_monitors,
    load_points,
    read_source,
)

__all__ = [
    "FEED_SPEC",
    "MESSAGE_SPEC",
    "MONITOR_SPEC",
    "POINT_SPEC",
    "SchemaError",
    "Tables",
    "conform",
    "load_feed",
    "load_messages",
    "load_monitors",
    "load_points",
    "read_source",
]
