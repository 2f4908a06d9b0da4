"""Text fragments shared by the DuckDB reference SQL of the plans.

The reference SQL restates each report's rules in plain SQL over the five input tables,
so that the Spark plans can be checked against an independent engine.
"""

from __future__ import annotations

from feedloom.config import DEFAULT_LAYOUT, NULL_TOKENS

PATH_RE = DEFAULT_LAYOUT.path_regex
TOKENS = "(" + ", ".join("'" + t + "'" for t in NULL_TOKENS) + ")"

# Feeds of the test listing, as the campaign report discovers them (alphabetical).
COUNTED_FEEDS = ("bounce", "click", "consent", "convert", "dynamic_content", "launch_state", "open")
EVENT_FEEDS = ("bounce", "click", "consent", "convert", "open")


def dt_of(c: str) -> str:
    """File day of a key, NULL unless it fits the layout with a real date."""
    parts = " || '-' || ".join(f"regexp_extract({c}, '{PATH_RE}', {i})" for i in (3, 4, 5))
    return f"CAST(try_strptime({parts}, '%Y-%m-%d') AS DATE)"


def feed_of(c: str) -> str:
    return f"(CASE WHEN {dt_of(c)} IS NOT NULL THEN regexp_extract({c}, '{PATH_RE}', 2) END)"


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN {TOKENS})"


def clean(c: str) -> str:
    return f"(CASE WHEN {c} NOT IN {TOKENS} THEN {c} END)"


def q(name: str) -> str:
    return '"' + name + '"'


MANIFEST_CTE = f"""manifest AS (
  SELECT path, size_bytes, modified_at, header, {feed_of('path')} AS feed, {dt_of('path')} AS dt
  FROM feed_files WHERE {dt_of('path')} IS NOT NULL
),
report_days AS (SELECT DISTINCT dt FROM manifest WHERE feed = 'sent' AND size_bytes > 0)"""


def lines_cte(name: str, columns: list[str], tables: tuple[str, ...] = ("sends", "engagements", "launch_states", "content_rules")) -> str:
    """CTE ``name`` with feed, dt, source_file and ``columns`` over the line tables."""
    have = {
        "sends": {"RIID", "CAMPAIGN_ID", "LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID", "EVENT_CAPTURED_DT"},
        "engagements": {"RIID", "CAMPAIGN_ID", "LAUNCH_ID", "EVENT_CAPTURED_DT", "LINK_URL"},
        "launch_states": {"line_no", "LAUNCH_ID", "CAMPAIGN_ID", "CAMPAIGN_NAME", "LAUNCH_STATUS", "LAUNCH_STARTED_DT"},
        "content_rules": {"line_no", "LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"},
    }
    selects = []
    for t in tables:
        cols = ", ".join(c if c in have[t] else f"CAST(NULL AS VARCHAR) AS {c}" for c in columns)
        sep = ", " if cols else ""
        selects.append(f"SELECT {feed_of('source_file')} AS feed, {dt_of('source_file')} AS dt, source_file{sep}{cols} FROM {t}")
    return f"{name} AS (\n  " + "\n  UNION ALL ".join(selects) + "\n)"
