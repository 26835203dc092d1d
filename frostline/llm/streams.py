"""Python functions over the rows of a partition as they stream by."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "int": pa.int32()}
ROWS_AT_ONCE = 1024


def map_rows(frame: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Apply ``function`` to the rows of each partition in their order; ``columns`` names its results and their types.

    Neither side of the function holds more than a batch of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = function(rows)
        while chunk := list(islice(results, ROWS_AT_ONCE)):
            arrays = [pa.array(values, ARROW_TYPES[kind]) for values, kind in zip(zip(*chunk), columns.values())]
            yield pa.RecordBatch.from_arrays(arrays, names=list(columns))

    return frame.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
