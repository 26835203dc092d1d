"""Pack documents into training sequences of a fixed token length.

Only the histogram of piece lengths reaches the driver. There, patterns of a
few lengths that fill a sequence are enumerated, their repeat counts are fitted
to the histogram by non-negative least squares and rounded down, and the pieces
left over are packed best-fit, longest first. The plan says, for each length,
which run of pieces goes to which sequences; every piece finds its place from
its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.ranks import number_rows
from frostline.llm.tokens import encode, load_encoding, read_vocabulary
from frostline.session import materialize

FIT_ROUNDS = 300


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those above ``capacity`` into full pieces.

    Returns (id, piece, start, length, ids_crc32). What does not fill a piece comes first.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary.value)
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.append(encode(encoding, text), np.array([end_id], dtype="<u4"))
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    out.append((doc, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32"])

    return source.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def _patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Patterns of two to four occurring lengths that fill a sequence exactly, each length as the longest once per shape."""
    present = [int(n) for n in np.flatnonzero(counts[:capacity]) if n]
    have, found = set(present), set()
    for a in present:
        rest = capacity - a
        if rest in have and rest <= a:
            found.add((a, rest))
        for parts in (2, 3):
            # The most frequent companion lengths leave the others for rounding.
            size = rest // parts
            for b in sorted(have & set(range(max(1, size - 24), size + 25)), key=lambda n: -counts[n])[:6]:
                last = rest - b * (parts - 1)
                if last in have:
                    found.add(tuple(sorted((a, *[b] * (parts - 1), last), reverse=True)))
    return sorted(found)


def _fit_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that minimise the squared error of the histogram, by multiplicative updates."""
    rows = np.concatenate([np.array(p) for p in patterns])
    cols = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    weight = counts.astype(float)
    gain = np.bincount(cols, weight[rows], minlength=len(patterns))
    repeats = np.full(len(patterns), weight.sum() / len(rows))
    for _ in range(FIT_ROUNDS):
        made = np.bincount(rows, repeats[cols], minlength=len(counts))
        repeats *= gain / np.maximum(np.bincount(cols, made[rows], minlength=len(patterns)), 1e-12)
    return repeats


def plan_packing(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Runs of equal pieces: (length, first, last, sequence, offset, each).

    ``counts[n]`` is the number of pieces of length n. Pieces ``first`` up to
    but not including ``last`` of a length go to sequences numbered from
    ``sequence`` on, ``each`` of them side by side in one sequence from ``offset``.
    """
    left = np.asarray(counts, dtype=np.int64).copy()
    used, plan, sequences = np.zeros_like(left), [], 0

    def place(pattern: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in pattern:
            plan.append((length, int(used[length]), int(used[length]) + repeats * each, sequences, offset, each))
            used[length] += repeats * each
            offset += length * each
        sequences += repeats

    if left[capacity]:
        place([(capacity, 1)], int(left[capacity]))
        left[capacity] = 0
    patterns = _patterns(left, capacity)
    if patterns:
        repeats = _fit_repeats(patterns, left)
        for k in np.argsort(-repeats, kind="stable"):
            lengths, each = np.unique(patterns[k], return_counts=True)
            times = min(int(repeats[k]), int((left[lengths] // each).min()))
            if times > 0:
                place(list(zip(lengths.tolist(), each.tolist())), times)
                left[lengths] -= times * each
    # Best fit, longest first, over groups of open sequences with the same content.
    open_groups: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    room = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            fits = np.flatnonzero(room[length:])
            if len(fits):
                free = length + int(fits[0])
                number, content = open_groups[free].pop()
                if not open_groups[free]:
                    room[free] = False
            else:
                free, number, content = capacity, count // (capacity // length) or 1, []
            each = max(1, min(free // length, count // number))
            taken = min(number, count // each)
            if taken < number and content:
                open_groups.setdefault(free, []).append((number - taken, content))
                room[free] = True
            rest = free - each * length
            count -= taken * each
            open_groups.setdefault(rest, []).append((taken, [*content, (length, each)]))
            room[rest] = rest > 0
    for groups in open_groups.values():
        for number, content in groups:
            place(content, number)
    return pd.DataFrame(plan, columns=["length", "first", "last", "sequence", "offset", "each"])


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Return (id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece of a document.

    A null or empty text is the end token alone. Pieces of a sequence lie side
    by side from offset 0. Other columns of ``docs`` are ignored, and an empty
    table gives an empty result. The plan's size depends on ``capacity`` alone.
    """
    spark = docs.sparkSession
    pieces = materialize(spark, token_pieces(docs, vocabulary_path, capacity, end_id, id_column, text_column), "token-pieces")
    histogram = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).toPandas()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[histogram["length"].to_numpy(dtype=np.int64)] = histogram["n"]
    plan = plan_packing(counts, capacity).sort_values(["length", "first"])
    shared = spark.sparkContext.broadcast({int(n): runs.drop(columns="length").to_numpy(dtype=np.int64) for n, runs in plan.groupby("length")})
    numbered = number_rows(pieces.withColumn("_piece", F.struct("id", "piece")), ["length"], "_piece", "_number", cells=32).drop("_piece")

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            numbers, lengths = batch.pop("_number").to_numpy(), batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                runs = shared.value[int(length)]
                run = runs[np.searchsorted(runs[:, 0], numbers[rows], side="right") - 1]
                step = numbers[rows] - run[:, 0]
                sequence[rows] = run[:, 2] + step // run[:, 4]
                offset[rows] = run[:, 3] + step % run[:, 4] * length
            yield batch.assign(sequence_id=sequence, offset=offset)

    kind = numbered.schema["id"].dataType.simpleString()
    columns = ["id", "piece", "start", "length", "ids_crc32"]
    packed = numbered.select(*columns, "_number").mapInPandas(
        locate, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_column)
