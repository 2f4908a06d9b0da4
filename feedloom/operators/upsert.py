"""A table that is merged into, kept as committed version folders.

Each merge reads the current version, combines it with new rows in one Spark job and
writes the next version folder. Spark writes ``_SUCCESS`` only when a version's job
commits, so a stopped merge leaves the previous version current. Merges here are built
from associative, idempotent combines (min, max, max-by), so merging the same input
twice, or inputs in any order, gives the same table.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.storage import open_store, qualified


class VersionedTable:
    """Parquet table under ``root``, one folder ``v=NNNNNNNNN`` per committed merge."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> list[tuple[int, bool]]:
        """Every version folder with whether its write committed."""
        from pyarrow import fs as pafs

        filesystem, path = open_store(qualified(self.spark, self.root))
        if filesystem.get_file_info(path).type != pafs.FileType.Directory:
            return []
        out = []
        for entry in filesystem.get_file_info(pafs.FileSelector(path)):
            name = posixpath.basename(entry.path)
            if entry.type == pafs.FileType.Directory and name.startswith("v="):
                ok = filesystem.get_file_info(posixpath.join(entry.path, "_SUCCESS"))
                out.append((int(name[2:]), ok.type == pafs.FileType.File))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v, committed in self._folders() if committed]

    def read(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.root}/v={v[-1]:09d}") if v else None

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        """Write ``combine(current, rows)`` as the next version and return it read back."""
        # number past every folder, committed or not: a stopped merge's folder is never reused
        folders = self._folders()
        nxt = (folders[-1][0] + 1) if folders else 1
        combine(self.read(), rows).write.mode("errorifexists").parquet(f"{self.root}/v={nxt:09d}")
        return self.read()
