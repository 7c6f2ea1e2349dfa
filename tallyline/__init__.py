"""Analytics for account-based ledgers on Apache Spark.

``plans`` contains predefined queries over a directory of input tables, ``jobs`` and ``streaming``
keep stored tables up to date, and ``operators`` provides their shared DataFrame transformations.
"""

from tallyline.ledger import Ledger
from tallyline.session import build_session
from tallyline.settings import Settings
from tallyline.sinks.store import Store

__all__ = ["Ledger", "Settings", "Store", "build_session"]
