"""Cut a corpus into shards of nearly equal bytes that never split copies of a text.

Texts are ordered by a hash, so equal texts lie together and form atomic
groups. Groups are summed into at most ``atoms`` ordered atoms by the leading
bits of that hash; only these sums reach the driver. There a binary search
finds the smallest capacity at which a greedy pass over the atoms needs no more
than the wanted number of shards, and the cuts are made at that capacity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.ranks import number_rows
from frostline.session import materialize

ATOM_BITS = 17


def _greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """End index of each shard when every shard takes what fits; None when ``shards`` do not suffice."""
    cuts, start, total = [], 0, int(ends[-1])
    while start < total:
        if len(cuts) == shards:
            return None
        cut = int(np.searchsorted(ends, start + capacity, side="right"))
        if cut == (cuts[-1] if cuts else 0):
            return None
        cuts.append(cut)
        start = int(ends[cut - 1])
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut positions of a contiguous partition whose largest part is as small as possible.

    ``sizes`` are the ordered atomic sizes. The result has ``shards`` end
    positions, the last being ``len(sizes)``; parts may be empty when there are
    fewer atoms than shards. Among the partitions that respect the smallest
    capacity, each cut is placed as near to an even share as that capacity allows.
    """
    if len(sizes) == 0:
        return [0] * shards
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    total = int(ends[-1])
    low, high = max(int(np.max(sizes)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if _greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    # The earliest place each cut may have so that the parts after it still fit.
    backwards = np.cumsum(np.asarray(sizes, dtype=np.int64)[::-1])
    late = _greedy_cuts(backwards, low, shards)
    late += [len(sizes)] * (shards - len(late))
    earliest = [len(sizes) - late[shards - 2 - k] for k in range(shards - 1)]
    cuts, start = [], 0
    for k in range(shards - 1):
        latest = int(np.searchsorted(ends, start + low, side="right"))
        even = start + (total - start) / (shards - k)
        near = int(np.searchsorted(ends, even))
        if near < len(ends) and near > 0 and even - ends[near - 1] < ends[near] - even:
            near -= 1
        cut = min(max(near + 1, earliest[k], cuts[-1] if cuts else 0), latest)
        cuts.append(cut)
        start = int(ends[cut - 1]) if cut else 0
    return [*cuts, len(sizes)]


def assign_atoms(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each atom. An atom above the even share of what is left has a shard to itself."""
    shard = np.zeros(len(sizes), dtype=np.int32)
    rest, left = np.arange(len(sizes)), shards
    while left > 1 and len(rest):
        hot = rest[sizes[rest] * left > sizes[rest].sum()]
        hot = hot[np.argsort(-sizes[hot], kind="stable")][: left - 1]
        if not len(hot):
            break
        shard[hot] = np.arange(shards - left, shards - left + len(hot))
        left -= len(hot)
        rest = np.setdiff1d(rest, hot)
    start = 0
    for k, cut in enumerate(minimax_cuts(sizes[rest], left)):
        shard[rest[start:cut]] = shards - left + k
        start = cut
    return shard


def shard_by_bytes(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
    overhead: int = 16, atom_bits: int = ATOM_BITS,
) -> DataFrame:
    """Return one row per document: id, size, text_crc32, atom, shard and slot.

    ``size`` is the UTF-8 length of the text plus ``overhead`` bytes for the
    record; a null text counts as empty and shares the group of empty texts.
    Equal texts share a shard, whatever their number. ``slot`` is the place in
    the shard, from 0 without gaps. Other columns of ``docs`` are ignored, and
    an empty table gives an empty result. The driver holds two numbers for each
    of at most ``2 ** atom_bits`` atoms.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(
        F.col(id_column),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - atom_bits).cast("int").alias("atom"),
    )
    sized = materialize(docs.sparkSession, sized, "document-sizes")
    atoms = sized.groupBy("atom").agg(F.sum("size").alias("size")).toPandas().sort_values("atom")
    shard = assign_atoms(atoms["size"].to_numpy(dtype=np.int64), shards)
    placed = docs.sparkSession.createDataFrame(
        pd.DataFrame({"atom": atoms["atom"].to_numpy(dtype=np.int32), "shard": shard}), "atom int, shard int"
    )
    return number_rows(sized.join(F.broadcast(placed), "atom"), ["shard"], id_column, "slot")
