"""Feed file keys: ``<bucket>/group/v1/<feed>/<YYYY>/<MM>/<DD>/<name>``.

A line's feed and day come only from the key of the file that holds it. A key that
does not fit the layout, or whose digits are not a real calendar date, gets NULL
feed and day and so drops out of every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.config import DEFAULT_LAYOUT, FeedLayout


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, group: int, layout: FeedLayout) -> Column:
    return F.regexp_extract(c, layout.path_regex, group)


def day_of(c: Column | str, layout: FeedLayout = DEFAULT_LAYOUT) -> Column:
    """File day from the key, NULL unless it fits the layout with a real date."""
    c = _col(c)
    ymd = F.concat_ws("-", _part(c, 3, layout), _part(c, 4, layout), _part(c, 5, layout))
    return F.when(c.rlike(layout.path_regex), F.try_to_date(ymd, "yyyy-MM-dd"))


def is_valid_path(c: Column | str, layout: FeedLayout = DEFAULT_LAYOUT) -> Column:
    """True for a key that fits the layout and names a real calendar date."""
    return F.coalesce(day_of(c, layout).isNotNull(), F.lit(False))


def feed_of(c: Column | str, layout: FeedLayout = DEFAULT_LAYOUT) -> Column:
    """Feed folder name from a valid key, else NULL."""
    c = _col(c)
    return F.when(is_valid_path(c, layout), _part(c, 2, layout))


def folder_of(c: Column | str) -> Column:
    """Everything up to and including the last '/'."""
    return F.regexp_extract(_col(c), r"^(.*/)", 1)


def file_name_of(c: Column | str) -> Column:
    """Everything after the last '/'."""
    return F.substring_index(_col(c), "/", -1)


def day_path(root: str, feed: Column | str, dt: Column | str,
             layout: FeedLayout = DEFAULT_LAYOUT) -> Column:
    """Folder of a feed and day under a root: ``<root>/group/v1/<feed>/YYYY/MM/DD/``."""
    return F.concat(F.lit(root.rstrip("/") + f"/{layout.prefix}/"), _col(feed), F.lit("/"),
                    F.date_format(_col(dt), "yyyy/MM/dd"), F.lit("/"))


def sibling_feed_path(c: Column | str, feed: str, layout: FeedLayout = DEFAULT_LAYOUT) -> Column:
    """The same day's folder of another feed: only the feed segment is replaced."""
    return F.regexp_replace(_col(c), f"/{layout.prefix}/{layout.feed_pattern}/", f"/{layout.prefix}/{feed}/")


def with_feed_day(df: DataFrame, path_col: str = "source_file",
                  layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``feed`` and ``dt`` parsed from a key column (NULL for stray keys)."""
    p = F.col(path_col)
    return df.withColumn("feed", feed_of(p, layout)).withColumn("dt", day_of(p, layout))


def file_day_map(listing: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Feed and day of each listed key (``path``), parsed once per file."""
    p = F.col("source_file")
    keys = listing.select(F.col("path").alias("source_file")).distinct()
    return keys.select("source_file", feed_of(p, layout).alias("_feed"), day_of(p, layout).alias("_dt"), F.lit(True).alias("_listed"))


def tag_by_map(df: DataFrame, file_map: DataFrame | None, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``feed`` and ``dt``: a hash lookup of ``source_file`` in ``file_map``; the key is
    parsed on the line only when it is missing from the map (or when there is no map)."""
    if file_map is None:
        return with_feed_day(df, layout=layout)
    p = F.col("source_file")
    missing = F.col("_listed").isNull()
    return (df.join(file_map, "source_file", "left")
            .withColumn("feed", F.when(missing, feed_of(p, layout)).otherwise(F.col("_feed")))
            .withColumn("dt", F.when(missing, day_of(p, layout)).otherwise(F.col("_dt")))
            .drop("_feed", "_dt", "_listed"))
