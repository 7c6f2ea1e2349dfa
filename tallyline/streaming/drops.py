"""Monitoring for rows dropped by streaming queries."""

from __future__ import annotations

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

logger = logging.getLogger(__name__)

# Name of the observed metric whose ``rows`` field counts future-dated rows.
FUTURE_DATED = "future_dated"


def get_dropped_counts(progress: StreamingQueryProgress) -> dict[str, int]:
    """Return one batch's drop counts. ``late`` counts asset-hour aggregates, not input rows."""
    metrics = progress.observedMetrics.get(FUTURE_DATED)
    return {
        "late": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
        FUTURE_DATED: metrics["rows"] if metrics else 0,
    }


class DroppedRowsListener(StreamingQueryListener):
    """Logs a warning for every micro-batch that drops rows."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        counts = get_dropped_counts(event.progress)
        if any(counts.values()):
            logger.warning("batch %d dropped %s", event.progress.batchId, counts)

    def onQueryStarted(self, event: object) -> None:
        """No-op: no rows have been dropped yet."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: every batch has already been reported."""
