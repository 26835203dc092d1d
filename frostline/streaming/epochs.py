"""An append-only sink for the changing rows of a streaming aggregate.

Each micro-batch writes the rows it changed into ``<table>/epoch=<id>/attempt=<uuid>``
and Spark's commit marker makes that attempt visible. A batch replayed after a
restart computes the same rows from the checkpointed state and writes another
attempt of the same epoch; readers take one committed attempt per epoch and,
per key, the row of the newest epoch. Nothing is ever overwritten or deleted,
so a stop at any point neither loses nor double counts rows. From time to time
the current rows are written once more, as ``upto=<id>``; readers then start
there, and the folders before it are no longer needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline import session

COMMITTED = "_SUCCESS"
# A table with fewer epochs since its last compaction is left as it is.
EPOCHS_BEFORE_COMPACTION = 50


def _number(name: str) -> int:
    """The epoch in a folder's name, such as ``epoch=000000000012`` or ``upto=000000000012-3f2a``."""
    return int(name.split("=")[1].split("-")[0])


def write_epoch(frame: DataFrame, batch_id: int, table: str) -> None:
    path = f"{table.rstrip('/')}/epoch={batch_id:012d}/attempt={uuid.uuid4().hex}"
    frame.withColumn("epoch", F.lit(batch_id).cast("long")).write.parquet(path)


def committed_paths(spark: SparkSession, table: str) -> list[str]:
    """The newest compaction, if any, and one committed attempt folder for each epoch after it, oldest first."""
    names = session.list_names(spark, table)
    compacted = [name for name in names if name.startswith("upto=") and session.path_exists(spark, f"{table}/{name}/{COMMITTED}")]
    paths = [f"{table}/{compacted[-1]}"] if compacted else []
    last = _number(compacted[-1]) if compacted else -1
    for epoch in names:
        if not epoch.startswith("epoch=") or _number(epoch) <= last:
            continue
        for attempt in session.list_names(spark, f"{table}/{epoch}"):
            candidate = f"{table}/{epoch}/{attempt}"
            if attempt.startswith("attempt=") and session.path_exists(spark, f"{candidate}/{COMMITTED}"):
                paths.append(candidate)
                break
    return paths


def read_epochs(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed epoch rows (with ``epoch``); empty with ``schema`` when nothing committed yet."""
    paths = committed_paths(spark, table)
    if not paths:
        return spark.createDataFrame([], f"{schema}, epoch BIGINT")
    return spark.read.parquet(*paths)


def read_current(spark: SparkSession, table: str, schema: str, key: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """Per key, the values written by the newest epoch that changed it."""
    rows = read_epochs(spark, table, schema)
    newest = rows.groupBy(*key).agg(F.max(F.struct("epoch", *values)).alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(
    spark: SparkSession, table: str, schema: str, key: tuple[str, ...], values: tuple[str, ...], at_least: int = EPOCHS_BEFORE_COMPACTION
) -> bool:
    """Write the current row of every key into one folder that stands for all epochs so far.

    Call it while no stream writes to ``table``. A batch replayed later from
    before that point writes rows that the folder already holds, and readers
    skip them.
    """
    paths = committed_paths(spark, table)
    if len(paths) < at_least:
        return False
    last = _number(paths[-1][len(table.rstrip("/")) + 1 :].split("/")[0])
    newest = read_epochs(spark, table, schema).groupBy(*key).agg(F.max(F.struct("epoch", *values)).alias("_v"))
    current = newest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v.epoch").alias("epoch"))
    current.write.parquet(f"{table.rstrip('/')}/upto={last:012d}-{uuid.uuid4().hex[:8]}")
    return True


def read_newest(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest committed epoch, or the newest one under ``before``; older epochs are not looked at."""
    names = [name for name in session.list_names(spark, table) if name.startswith("epoch=")]
    for name in reversed(names):
        if before is not None and int(name[len("epoch="):]) >= before:
            continue
        for attempt in session.list_names(spark, f"{table}/{name}"):
            if session.path_exists(spark, f"{table}/{name}/{attempt}/{COMMITTED}"):
                return spark.read.schema(schema).parquet(f"{table}/{name}/{attempt}")
    return spark.createDataFrame([], schema)
