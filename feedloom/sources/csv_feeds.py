"""Read the landing area's gzip CSV feed files into the feed line tables.

Spark binds CSV columns by position, so files whose headers differ must not be read
together: every file is first probed on the executors (header, line count, status), then
files are scanned in groups of identical header, each with its own all-string schema, and
the groups are combined by column name. Feed and day still come from each line's file key.

File status: ``missing`` (zero bytes), ``empty`` (header only, or gzip of nothing),
``corrupt`` (not gzip, truncated or unparsable) or ``ok``. A corrupt file of an event feed
blanks that feed for its day; a corrupt ``sent`` file fails the run before anything is
read, since it decides which campaigns are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedloom.config import DEFAULT_LAYOUT, FeedLayout
from feedloom.sources.listing import feed_manifest, list_landing
from feedloom.sources.storage import open_store
from feedloom.sources.tables import FeedTables

CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

PROBE_SCHEMA = "path string, header string, lines long, status string, error string"

# Columns each line table keeps, in addition to source_file and line_no. Tables that are read
# for one report have line_no only for the two dimension feeds, as the order of their lines matters.
TABLE_COLUMNS = {
    "sends": ["RIID", "CAMPAIGN_ID", "LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID", "EVENT_CAPTURED_DT"],
    "engagements": ["RIID", "CAMPAIGN_ID", "LAUNCH_ID", "EVENT_CAPTURED_DT", "LINK_URL"],
    "launch_states": ["LAUNCH_ID", "CAMPAIGN_ID", "CAMPAIGN_NAME", "LAUNCH_STATUS", "LAUNCH_STARTED_DT"],
    "content_rules": ["LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"],
}


def _header(filesystem, path: str) -> list[str] | None:
    import csv
    import io

    with filesystem.open_input_stream(path, compression="gzip") as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
        row = next(csv.reader(text), None)
    return row


def _probe_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, uri, size in zip(batch["path"], batch["uri"], batch["size_bytes"]):
            if not size:
                out.append((path, None, None, "missing", None))
                continue
            try:
                filesystem, p = open_store(uri)
                names = _header(filesystem, p)
                out.append((path, ",".join(names) if names else None, None, "ok" if names else "empty", None))
            except (OSError, EOFError, UnicodeDecodeError) as exc:
                out.append((path, None, None, "corrupt", str(exc)[:200]))
        yield pd.DataFrame(out, columns=["path", "header", "lines", "status", "error"])


def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import csv as pacsv

    for batch in batches:
        out = []
        for path, uri, size in zip(batch["path"], batch["uri"], batch["size_bytes"]):
            if not size:
                out.append((path, None, 0, "missing", None))
                continue
            names = None
            try:
                filesystem, p = open_store(uri)
                names = _header(filesystem, p)
                if not names:
                    out.append((path, None, 0, "empty", None))
                    continue
                lines = 0
                with filesystem.open_input_stream(p, compression="gzip") as stream:
                    reader = pacsv.open_csv(
                        stream,
                        read_options=pacsv.ReadOptions(skip_rows=1, column_names=names, block_size=8 << 20),
                        parse_options=pacsv.ParseOptions(newlines_in_values=True),
                        convert_options=pacsv.ConvertOptions(column_types={n: pa.string() for n in names}))
                    for rb in reader:
                        lines += rb.num_rows
                out.append((path, ",".join(names), lines, "ok" if lines else "empty", None))
            except pa.ArrowInvalid as exc:
                empty = "Empty CSV file" in str(exc)
                header = ",".join(names) if names and empty else None
                out.append((path, header, 0, "empty" if empty else "corrupt", None if empty else str(exc)[:200]))
            except (OSError, EOFError, UnicodeDecodeError) as exc:
                out.append((path, None, 0, "corrupt", str(exc)[:200]))
        yield pd.DataFrame(out, columns=["path", "header", "lines", "status", "error"])


def probe_files(listing: DataFrame, full: bool = True) -> DataFrame:
    """Per listed file: its header, number of CSV records and status, read on executors.

    With ``full`` each file is streamed to its end once (gzip integrity and CSV structure
    are checked), so a truncated file blanks its feed-day instead of giving a partial
    count. Without it only the header is read (``lines`` is NULL), and a damaged file
    makes the later read fail instead. The work is spread over the files.
    """
    from feedloom.session import task_slots

    # an explicit count: files are few but each probe is long, so they must spread out
    files = listing.select("path", "uri", "size_bytes").repartition(task_slots(listing.sparkSession), "path")
    return files.mapInPandas(_probe if full else _probe_headers, PROBE_SCHEMA)


def _key_prefix(root: str) -> str:
    """What to strip from a file URI to get its key (the root's parent folder)."""
    parent = root.rstrip("/").rsplit("/", 1)[0] + "/"
    return parent.replace("file://", "").replace("file:", "")


def _read_groups(spark: SparkSession, groups: list, keep: list[str], root: str) -> DataFrame | None:
    """Union of the header groups (rows with ``uris`` and ``header``), columns by name."""
    parts = [_read_group(spark, list(g["uris"]), g["header"], keep, _key_prefix(root)) for g in groups]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_group(spark: SparkSession, uris: list[str], header: str, keep: list[str], root_parent: str) -> DataFrame:
    names = header.split(",")
    schema = ", ".join(f"`{n}` string" for n in names)
    df = spark.read.options(**CSV_READ).schema(schema).csv(uris)
    path = F.col("_metadata.file_path")  # on every line, so it is cut without a pattern
    key = F.when(path.startswith("file://"), path.substr(8, 1 << 20)).when(path.startswith("file:"), path.substr(6, 1 << 20)).otherwise(path)
    source = F.when(key.startswith(root_parent), key.substr(len(root_parent) + 1, 1 << 20)).otherwise(key)
    return df.select(source.alias("source_file"),
                     *[F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in keep])


def _typed(lines: DataFrame) -> DataFrame:
    """Recipient ids as numbers and times as timestamps; a malformed one becomes NULL."""
    kinds = {c: "bigint" if c == "RIID" else "timestamp_ntz" for c in lines.columns if c == "RIID" or c.endswith("_DT")}
    return lines.withColumns({c: F.col(c).try_cast(kind) for c, kind in kinds.items()})


def _numbered(lines: DataFrame) -> DataFrame:
    """Add line_no, from 1 in each file. A gzip file is read by one task, from start to end, so
    its lines are counted as they pass, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            files = pa.compute.run_end_encode(batch.column("source_file"))
            starts = np.concatenate(([0], files.run_ends.to_numpy()[:-1]))
            sizes = np.diff(starts, append=batch.num_rows)
            before = np.zeros(len(starts), np.int64)
            before[0] = count if files.values[0].as_py() == file else 0
            numbers = np.arange(batch.num_rows) + np.repeat(before - starts, sizes) + 1
            file, count = files.values[-1].as_py(), int(numbers[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "line_no"])

    return lines.mapInArrow(run, StructType([*lines.schema, StructField("line_no", LongType())]))


def read_feed_tables(spark: SparkSession, root: str, layout: FeedLayout = DEFAULT_LAYOUT,
                     days: list | None = None, verify: bool = True, line_numbers: bool = False) -> tuple[FeedTables, DataFrame]:
    """Build the five input tables from the gzip CSV files under ``root``.

    Returns the tables and the per-file probe (header, lines, status). The distinct headers
    and the paths of each header group pass through the driver: one entry per file. With
    ``days``, only files of those days are probed and read (the listing keeps every file, so
    feeds are still discovered from the whole tree). ``verify`` False reads only headers up
    front (see :func:`probe_files`). ``line_numbers`` adds line_no to the tables of all feeds.
    """
    from feedloom.functions.paths import day_of

    full = list_landing(spark, root)
    listing = (full.where(day_of(F.col("path"), layout).isin(list(days))) if days is not None else full).cache()
    probe = probe_files(listing, full=verify).cache()
    files = listing.join(probe, "path")
    manifest = feed_manifest(files.select("path", "size_bytes", "modified_at", "header"), layout)
    bad_sent = manifest.join(probe.where(F.col("status") == "corrupt"), "path").where(F.col("feed") == layout.anchor)
    bad = bad_sent.select("path", "error").limit(5).collect()
    if bad:
        raise RuntimeError(f"unreadable {layout.anchor} files: {[(r['path'], r['error']) for r in bad]}")
    corrupt_days = (manifest.join(probe.where(F.col("status") == "corrupt"), "path")
                    .select("feed", "dt").distinct())
    readable = (manifest.join(probe.where(F.col("status") == "ok").select("path"), "path")
                .join(corrupt_days, ["feed", "dt"], "left_anti")
                .join(listing.select("path", "uri"), "path"))
    groups = readable.groupBy("feed", "header").agg(F.collect_list("uri").alias("uris")).collect()
    role_table = {layout.anchor: "sends", layout.launch_dimension: "launch_states",
                  layout.content_dimension: "content_rules"}
    by_table: dict[str, list] = {name: [] for name in TABLE_COLUMNS}
    for g in groups:
        by_table[role_table.get(g["feed"], "engagements")].append(g)
    tables = {}
    for name, table_groups in by_table.items():
        df = _read_groups(spark, table_groups, TABLE_COLUMNS[name], root)
        if df is None:
            df = spark.createDataFrame([], "source_file string, " + ", ".join(f"`{c}` string" for c in TABLE_COLUMNS[name]))
        tables[name] = _numbered(_typed(df)) if line_numbers or name in ("launch_states", "content_rules") else _typed(df)
    listing_table = files.select("path", "size_bytes", "modified_at", "header", "status")
    if days is not None:
        everything = full.select("path", "size_bytes", "modified_at", F.lit(None).cast("string").alias("header"),
                                 F.lit(None).cast("string").alias("status"))
        return FeedTables(layout=layout, feed_files=listing_table, full_listing=everything, days=tuple(days),
                          **tables), probe
    return FeedTables(layout=layout, feed_files=listing_table, **tables), probe


def scan_prefix(spark: SparkSession, root: str, prefix: str, columns: list[str]) -> DataFrame:
    """Every readable file under ``prefix`` (a folder below ``root``) as lines with
    ``source_file`` and ``columns`` picked by header name; files lacking a column give NULL.

    Unlike the daily reports, nothing is left out for its day or feed: this is the input
    of per-file summaries over any part of the tree.
    """
    listing = list_landing(spark, root, prefix=prefix).cache()
    probe = probe_files(listing)
    ok = listing.join(probe.where(F.col("status") == "ok").select("path", "header"), "path")
    groups = ok.groupBy("header").agg(F.collect_list("uri").alias("uris")).collect()
    out = _read_groups(spark, groups, columns, root)
    if out is None:
        return spark.createDataFrame([], "source_file string, " + ", ".join(f"`{c}` string" for c in columns))
    return out


def read_csv_inferred(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files with inferred column types (as a quick look at a single feed).

    Inference reads the data twice and turns ids such as '007' into numbers; the reports
    always read text.
    """
    return spark.read.options(**CSV_READ).option("inferSchema", "true").csv(paths)
