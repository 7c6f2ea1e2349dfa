"""Detection of source rows missing from a target table, including late-arriving rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from tallyline.operators.skew import semi_join
from tallyline.scratch import materialize_measuring


@dataclass(frozen=True)
class Increment:
    """The distinct new ``keys``, their count (``size``), and the matching source ``rows``."""

    rows: DataFrame
    keys: DataFrame
    size: int

    @classmethod
    def between(cls, source: DataFrame, target: DataFrame, key: str) -> Increment:
        """Find new keys with an anti join, then read full rows only within their min/max range."""
        missing_keys = (
            source.select(key).distinct().join(target.select(key), key, "left_anti")
        )
        key_stats = array(count("*"), F.min(key), F.max(key))
        keys, (key_count, min_key, max_key) = materialize_measuring(
            missing_keys, key_stats
        )
        return cls(
            semi_join(source.filter(col(key).between(min_key, max_key)), keys),
            keys,
            key_count,
        )
