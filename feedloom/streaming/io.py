"""Stream sources and the keyed results-table sink used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``, with the schema of what is already there.

    The table is one or more ``<name>*.parquet`` files, or a ``<name>.parquet`` folder that
    ingestion has written by day.
    """
    files = f"{folder.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(files).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def partition_upsert(out: str, part_col: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink: replace rows by ``keys`` (NULL-safe) in table ``out``.

    Only the partitions (values of ``part_col``) that the micro-batch touches are read,
    merged and rewritten, with dynamic partition overwrite. The merged rows are
    checkpointed first, which cuts the lineage back to the files being replaced. Rows
    carry absolute values (totals from the stream's state), so replaying a batch is a no-op.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _merge(spark, batch)
        finally:
            batch.unpersist()

    def _merge(spark: SparkSession, batch: DataFrame) -> None:
        if batch.isEmpty():
            return
        touched = [r[0] for r in batch.select(part_col).distinct().collect()]
        merged = batch
        if table_exists(spark, out):
            cond = F.col(part_col).isin([v for v in touched if v is not None])
            if None in touched:
                cond = cond | F.col(part_col).isNull()
            current = spark.read.parquet(out).where(cond).select(*batch.columns)
            on = reduce(lambda a, b: a & b, [current[k].eqNullSafe(batch[k]) for k in keys])
            merged = current.join(batch, on, "left_anti").unionByName(batch)
        merged = merged.checkpoint(eager=True)
        (merged.hint("rebalance", part_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part_col).parquet(out))

    return upsert


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
