"""feedloom: Spark jobs that turn e-mail marketing export feeds into daily campaign reports.

The feeds land as gzip CSV files under ``<bucket>/group/v1/<feed>/<YYYY>/<MM>/<DD>/``.
Every job here is a DataFrame plan: feed and day come from each line's file path,
counts are conditional aggregates, and reports are joins of those aggregates.
"""

from feedloom.config import FeedLayout, DEFAULT_LAYOUT
from feedloom.sources.tables import FeedTables

__all__ = ["FeedLayout", "DEFAULT_LAYOUT", "FeedTables"]
