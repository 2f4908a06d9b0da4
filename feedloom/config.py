"""What the reports assume about the landing area, in one place.

Nothing here names a real store: the root is always a parameter of the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw CSV values that a CSV reader treats as a missing value (besides an empty field).
# Matching is exact and case-sensitive, without trimming.
NULL_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


@dataclass(frozen=True)
class FeedLayout:
    """Layout of the landing area and the roles its feeds play.

    ``anchor`` is the feed that decides which days get a report; ``skipped`` feeds are
    never counted; the two dimension feeds are joined, not counted, in the launch report.
    """

    bucket_pattern: str = "[a-z-]{1,50}"
    feed_pattern: str = "[a-z_]{1,50}"
    prefix: str = "group/v1"
    anchor: str = "sent"
    launch_dimension: str = "launch_state"
    content_dimension: str = "dynamic_content"
    skipped: tuple[str, ...] = ("customer", "program", "program_state")
    null_tokens: tuple[str, ...] = field(default=NULL_TOKENS)

    @property
    def path_regex(self) -> str:
        """Full-match regex of a feed file key: bucket, feed, year, month, day, name."""
        return (
            f"^({self.bucket_pattern})/{self.prefix}/({self.feed_pattern})/"
            r"([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)$"
        )

    def role(self, feed: str) -> str:
        """Role of a feed by exact name: anchor, dimension, skipped or event."""
        if feed == self.anchor:
            return "anchor"
        if feed == self.launch_dimension:
            return "launch_dimension"
        if feed == self.content_dimension:
            return "content_dimension"
        if feed in self.skipped:
            return "skipped"
        return "event"

    def counted_feeds(self, feeds: list[str]) -> list[str]:
        """Feeds that get a count column in the campaign report, alphabetically."""
        return sorted(f for f in set(feeds) if f != self.anchor and f not in self.skipped)

    def event_feeds(self, feeds: list[str]) -> list[str]:
        """Feeds counted as launch events: everything that is neither anchor, dimension nor skipped."""
        return sorted(f for f in set(feeds) if self.role(f) == "event")


DEFAULT_LAYOUT = FeedLayout()
