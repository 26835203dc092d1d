"""A persistent table holding only the latest version of each station-month-element record.

Each year of records is a bucket, since a delivery holds few different years. A
merge rewrites only the buckets that the new lines touch, into a folder of its own (``v000001``,
``v000002``, ...), and then writes a manifest that says in which folder each
bucket's newest content lies. The manifest commits the merge: readers always see
a complete table, a merge that stops part-way leaves a folder that readers
ignore, and merging the same lines again yields the same rows. Folders that no
bucket lies in any more can be expired (see :func:`unused_folders`).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline import session
from frostline.operators import versions

COLUMNS = ("station_id", "year", "month", "element", "file_name", "line_no", "ingested_at")
MANIFEST = "_manifest"


def snapshots(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed merges of ``table``, oldest first."""
    found = []
    for name in session.list_names(spark, table):
        if name.startswith("v") and name[1:].isdigit() and session.path_exists(spark, f"{table}/{name}/{MANIFEST}"):
            found.append(int(name[1:]))
    return sorted(found)


def snapshot_path(table: str, number: int) -> str:
    return f"{table}/v{number:06d}"


def bucket_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """Folder of each bucket's newest content; empty before the first merge."""
    committed = snapshots(spark, table)
    if not committed:
        return {}
    places = json.loads(session.read_marker(spark, f"{snapshot_path(table, committed[-1])}/{MANIFEST}"))
    return {int(bucket): f"{snapshot_path(table, number)}/bucket={bucket}" for bucket, number in places.items()}


def read_latest(spark: SparkSession, table: str, payload: tuple[str, ...] = ("line",)) -> DataFrame | None:
    folders = bucket_folders(spark, table)
    return spark.read.parquet(*folders.values()).select(*COLUMNS, *payload) if folders else None


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Buckets of earlier merges that a later one has replaced, for the store to expire once no reader is left on them."""
    in_use = set(bucket_folders(spark, table).values())
    every = [f"{snapshot_path(table, n)}/{name}" for n in snapshots(spark, table) for name in session.list_names(spark, snapshot_path(table, n)) if name.startswith("bucket=")]
    return [folder for folder in every if folder not in in_use]


def merge_lines(spark: SparkSession, table: str, lines: DataFrame) -> str:
    """Merge delivered lines into ``table``; returns the folder with the buckets that changed."""
    return merge_records(spark, table, versions.keyed_records(lines))


def merge_records(spark: SparkSession, table: str, records: DataFrame, payload: tuple[str, ...] = ("line",)) -> str:
    """Merge records with their delivery columns and ``payload``, which must be the same columns in every merge of a table."""
    bucket = F.col("year").alias("bucket")
    latest = versions.pick_latest(records, payload=payload)
    incoming = session.materialize(spark, latest.select(*COLUMNS, *payload, bucket), "incoming-records")
    touched = sorted(row.bucket for row in incoming.select("bucket").distinct().collect())
    folders, committed = bucket_folders(spark, table), snapshots(spark, table)
    number = (committed[-1] if committed else 0) + 1
    while session.path_exists(spark, snapshot_path(table, number)):
        number += 1
    path = snapshot_path(table, number)
    candidates = incoming.select(*COLUMNS, *payload)
    current = [folders[b] for b in touched if b in folders]
    if current:
        candidates = candidates.unionByName(spark.read.parquet(*current).select(*COLUMNS, *payload))
    merged = versions.pick_latest(candidates, payload=payload).select(*COLUMNS, *payload, bucket)
    # One task per small year, several for a large one.
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    places = {b: int(folder.rsplit("/", 2)[1][1:]) for b, folder in folders.items()} | {b: number for b in touched}
    session.write_marker(spark, f"{path}/{MANIFEST}", json.dumps(places))
    return path
