"""Tables in partitions whose current folders are named by a committed list.

Replacing partitions never touches their old files. A run writes its rows to folders of its
own and then commits a new list, which names the current folder of every partition of every
table. So several tables change together, a partition can also become empty, and a run that
stops midway leaves what was there before. Files can be bucketed by a key; groups and joins by
that key then read them without a shuffle. A list is a small Parquet folder,
``_list/v=NNNNNNNNN``, that counts once Spark has marked it complete; two runs that commit at
once cannot both write the same version, and the later one fails.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from feedloom.sources.storage import matching, remove_folder

_LIST = "table string, schema string, part string, run string"


class PartitionStore:
    """Parquet tables under ``root``. A partition is named like its folder, ``feed=open/dt=2025-05-01``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()

    def _version(self) -> int:
        done = matching(self.spark, f"{self.root}/_list/v=*/_SUCCESS")
        return int(re.search(r"/v=(\d+)/_SUCCESS$", done[-1])[1]) if done else 0

    def _entries(self) -> list[tuple[str, str, str | None, str | None]]:
        """(table, schema, part, run) of every current partition, and one without part per table."""
        version = self._version()
        return [tuple(row) for row in self.spark.read.schema(_LIST).parquet(f"{self.root}/_list/v={version:09d}").collect()] if version else []

    def exists(self) -> bool:
        return self._version() > 0

    def parts(self, table: str) -> dict[str, str]:
        """The current partitions of a table, each with the run that wrote it."""
        return {part: run for name, _, part, run in self._entries() if name == table and part is not None}

    def _folder(self, table: str, run: str, part: str = "") -> str:
        return f"{self.root}/{table}.parquet/run={run}/{part}".rstrip("/")

    def read(self, table: str, only: Callable[[str], bool] | None = None) -> DataFrame:
        """A table's current rows, or those of the partitions whose name ``only`` accepts."""
        entries = [entry for entry in self._entries() if entry[0] == table]
        if not entries:
            raise ValueError(f"{self.root} has no table {table}")
        schema = StructType.fromJson(json.loads(entries[0][1]))
        folders = [self._folder(table, run, part) for _, _, part, run in entries if part is not None and (only is None or only(part))]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}.parquet").parquet(*folders)
        return rows.select(*schema.names)

    def buckets(self, table: str) -> tuple[int, str] | None:
        """How many buckets a table's files have, and by which key."""
        schemas = [StructType.fromJson(json.loads(schema)) for name, schema, _, _ in self._entries() if name == table]
        return next(((field.metadata["buckets"], field.name) for field in schemas[0] if "buckets" in field.metadata), None) if schemas else None

    def read_bucketed(self, table: str) -> DataFrame:
        """A table with bucketed files, in a form that tells Spark so."""
        entries, (buckets, key) = [entry for entry in self._entries() if entry[0] == table], self.buckets(table)
        schema = StructType.fromJson(json.loads(entries[0][1]))
        parts = [(part, run) for _, _, part, run in entries if part is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        name = f"buckets_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        by = ", ".join(f"`{value.split('=')[0]}`" for value in parts[0][0].split("/"))
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({by}) CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS "
                       f"LOCATION '{self.root}/{table}.parquet/empty'")
        places = [(", ".join("`{}` = '{}'".format(*value.split("=")) for value in part.split("/")), self._folder(table, run, part)) for part, run in parts]
        self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION ({values}) LOCATION '{place}'" for values, place in places))
        return self.spark.table(name).select(*schema.names)

    def _write(self, rows: DataFrame, folder: str, keys: list[str], bucketed: tuple[int, str] | None) -> None:
        if bucketed is None:
            # rebalance: adaptive execution sizes the write tasks and splits a large partition
            rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(folder)
            return
        name = f"buckets_{uuid.uuid4().hex}"
        # one task per bucket, so each partition gets one file per bucket
        rows.repartition(*bucketed).write.partitionBy(*keys).bucketBy(*bucketed).sortBy(bucketed[1]).option("path", folder).format("parquet").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files outlive the name

    def replace(self, tables: dict[str, DataFrame], keys: list[str], stale: Callable[[str], bool], buckets: dict[str, tuple[int, str]] | None = None,
                also: dict[str, DataFrame] | None = None) -> None:
        """Put the rows of ``tables`` in the place of all their partitions that ``stale`` accepts.

        ``keys`` are the columns that partition the rows. Partitions that get rows are
        replaced as well; a stale one without rows is empty from then on. ``buckets`` gives the
        number of buckets and their key for tables that have some; it never changes for a table. ``also`` has small tables without
        partitions, which are replaced whole.
        """
        run, version = uuid.uuid4().hex, self._version()
        kept = {(name, part): (name, schema, part, old) for name, schema, part, old in self._entries() if name not in tables or (part is not None and not stale(part))}
        for name, rows in tables.items():
            folder = self._folder(name, run)
            bucketed = (buckets or {}).get(name)
            self._write(rows, folder, keys, bucketed)
            self._made.add(run)
            fields = [field for field in rows.schema if field.name not in keys] + [rows.schema[key] for key in keys]
            schema = StructType([StructField(f.name, f.dataType, metadata={"buckets": bucketed[0]} if bucketed and f.name == bucketed[1] else None) for f in fields]).json()
            kept[name, None] = (name, schema, None, None)
            for found in matching(self.spark, "/".join([folder, *(f"{key}=*" for key in keys)])):
                part = "/".join(found.rsplit("/", len(keys))[1:])
                kept[name, part] = (name, schema, part, run)
        for name, rows in (also or {}).items():
            rows.coalesce(1).write.parquet(self._folder(name, run))
            kept = {key: entry for key, entry in kept.items() if key[0] != name} | {(name, ""): (name, rows.schema.json(), "", run)}
        listed = self.spark.createDataFrame(list(kept.values()), _LIST)
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_list/v={version + 1:09d}")

    def superseded(self) -> list[str]:
        """Folders with rows that no longer count. Those that this object wrote are deleted;
        the rest are returned, to be deleted by whoever runs the store."""
        current = {(name, part, run) for name, _, part, run in self._entries() if part}
        left = []
        for name in {name for name, _, part, _ in self._entries() if part is None}:
            depth = max((part.count("/") + 1 for table, part, _ in current if table == name), default=1)
            for folder in matching(self.spark, "/".join([f"{self.root}/{name}.parquet/run=*", *["*=*"] * depth])):
                run, part = re.search(r"/run=([0-9a-f]+)/(.+)$", folder).groups()
                if (name, part, run) not in current:
                    if run in self._made:
                        remove_folder(self.spark, folder)
                    else:
                        left.append(folder)
        return left
