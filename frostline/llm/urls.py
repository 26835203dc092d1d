"""URL rules and blocklists, looked up in a sorted array of string digests.

A list is one file: the sorted 64-bit digests of its entries, then the entries
themselves. Spark copies it from the shared folder to every executor, where all
workers of a machine map the same file into memory. A batch of URLs is looked
up by one vectorised binary search, and every hit is compared with the stored
string, so that two strings with equal digests cannot be mixed up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import new_work_folder, write_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


@dataclass(frozen=True)
class DigestList:
    """Entries of the form host plus path start, in a file that Spark has sent to the executors."""

    name: str
    entries: int
    path_lengths: tuple[int, ...]

    @classmethod
    def publish(cls, spark: SparkSession, entries: Iterable[tuple[str, str]]) -> DigestList:
        """Write the (host, path start) pairs to the shared folder as one sorted file; repeats count once."""
        pairs = sorted(set(entries), key=lambda e: _digest(e[0] + e[1]))
        texts = [(host + path).encode("utf-8") for host, path in pairs]
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype="<u8")
        ends = np.cumsum([0, *map(len, texts)]).astype("<i8")
        name = f"urls-{uuid.uuid4().hex}.bin"
        path = f"{new_work_folder(spark, 'url-list')}/{name}"
        write_bytes(spark, path, digests.tobytes() + ends.tobytes() + b"".join(texts))
        spark.sparkContext.addFile(path)
        return cls(name, len(pairs), tuple(sorted({len(path) for _, path in pairs})))

    def open(self) -> _OpenList:
        return _OpenList(self)


class _OpenList:
    def __init__(self, source: DigestList):
        self.path_lengths, n = source.path_lengths, source.entries
        data = np.memmap(SparkFiles.get(source.name), dtype=np.uint8, mode="r")
        self.digests = data[: 8 * n].view("<u8")
        self.ends = data[8 * n : 16 * n + 8].view("<i8")
        self.texts = data[16 * n + 8 :]

    def longest(self, hosts: list[str], paths: list[str]) -> list[str | None]:
        """For each URL the longest entry whose host is its host or a parent domain and whose path starts its path."""
        found: list[str | None] = [None] * len(hosts)
        rows, tried = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            starts = [path[:n] for n in self.path_lengths if n <= len(path)]
            at = 0
            while starts:
                rows += [row] * len(starts)
                tried += [host[at:] + start for start in starts]
                at = host.find(".", at) + 1
                if not at:
                    break
        if not tried or not len(self.digests):
            return found
        digests = np.array([_digest(t) for t in tried], dtype=np.uint64)
        at = np.searchsorted(self.digests, digests)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests)
        for hit in hits.tolist():
            text, k = tried[hit], int(at[hit])
            while k < len(self.digests) and self.digests[k] == digests[hit]:
                stored = self.texts[self.ends[k] : self.ends[k + 1]].tobytes().decode("utf-8")
                if stored == text and len(text) > len(found[rows[hit]] or ""):
                    found[rows[hit]] = text
                k += 1
        return found


def judge_urls(
    pages: DataFrame, rules: dict[tuple[str, str], str], blocked: Iterable[tuple[str, str]],
    id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """Return (id, host, path, rule, verdict, blocked_by) for every page.

    The longest fitting rule decides; without one, a URL is blocked when the
    blocklist holds its host or a parent domain, and allowed otherwise. Rules
    and blocklist entries are (host, path start) pairs. The host is what follows
    the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased, and
    the path what follows up to ``?``, ``#`` or the end. A null URL, or one
    without ``://``, has neither, fits nothing and is allowed.
    """
    spark = pages.sparkSession
    rule_list = DigestList.publish(spark, rules)
    block_list = DigestList.publish(spark, blocked)
    verdicts = {host + path: verdict for (host, path), verdict in rules.items()}
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    urls = pages.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.translate(F.regexp_extract(url_column, parts, 1), UPPER, LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url_column, parts, 2), F.lit("")).alias("path"),
    )
    id_type = urls.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules_open, blocks_open = rule_list.open(), block_list.open()
        for batch in batches:
            hosts, paths = batch["host"].tolist(), batch["path"].tolist()
            batch["rule"] = pd.Series(rules_open.longest(hosts, paths), index=batch.index, dtype="object")
            batch["blocked_by"] = pd.Series(blocks_open.longest(hosts, paths), index=batch.index, dtype="object")
            batch["verdict"] = [
                verdicts[rule] if rule is not None else "block" if block is not None else "allow"
                for rule, block in zip(batch["rule"], batch["blocked_by"])
            ]
            yield batch[["id", "host", "path", "rule", "verdict", "blocked_by"]]

    judged = urls.mapInPandas(judge, f"id {id_type}, host string, path string, rule string, verdict string, blocked_by string")
    return judged.withColumnRenamed("id", id_column)
