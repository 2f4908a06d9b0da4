"""Column expressions shared by every job: path parsing and id cleaning."""

from feedloom.functions.ids import clean, is_missing, is_present, or_sentinel, strict_integer
from feedloom.functions.paths import (
    day_of,
    feed_of,
    file_name_of,
    folder_of,
    is_valid_path,
    day_path,
    file_day_map,
    sibling_feed_path,
    tag_by_map,
    with_feed_day,
)

__all__ = [
    "clean", "is_missing", "is_present", "or_sentinel", "strict_integer",
    "day_of", "feed_of", "file_name_of", "folder_of", "is_valid_path",
    "day_path", "file_day_map", "sibling_feed_path", "tag_by_map", "with_feed_day",
]
