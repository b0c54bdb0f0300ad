"""Leaving an audit row for every ingestion stream that dies, even before it has finished its first file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.streaming.listener import QueryIdleEvent, QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent, StreamingQueryListener

from feedhouse.plans.ingest import AUDIT_TABLE, append_audit
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed
from feedhouse.streaming.file_units import stream_name

# Characters of an error message that the audit log keeps; Spark's messages carry whole stack traces.
MESSAGE_LENGTH = 2000


class FailureLog(StreamingQueryListener):
    """Watches the file streams of some feeds into one warehouse; add it with ``spark.streams.addListener``.

    Spark tells it of every end of a stream. An end with an error becomes a FAILED row, once per run of the stream.
    """

    def __init__(self, wh: Warehouse, feeds: list[Feed]):
        self.wh = wh
        self.feeds = {stream_name(wh, f): f for f in feeds}
        self.running: dict[str, tuple[Feed, dt.datetime]] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name in self.feeds:
            self.running[str(event.runId)] = self.feeds[event.name], dt.datetime.now()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        pass

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        run = str(event.runId)
        feed, started = self.running.get(run, (None, None))
        tag = f"stopped-{run}"
        try:
            if feed and event.exception and not (self.wh.exists(AUDIT_TABLE) and tag in self.wh.tags(AUDIT_TABLE)):
                append_audit(self.wh, feed, started, dt.datetime.now(), 0, 0, "FAILED", event.exception[:MESSAGE_LENGTH], tag)
        finally:
            self.running.pop(run, None)  # only now, so that whoever waits for it finds the row
