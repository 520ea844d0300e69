"""Adds columns that Python computes, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters of text that one call gets at most; a longer single text is its own call.
SLICE_CHARS = 16_000_000


def slices(texts: pa.Array, most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a batch into row ranges of at most ``most`` bytes, so memory stays bounded."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def with_columns(df: DataFrame, column: str, fields: list[T.StructField],
                 compute: Callable[[], Callable[[pa.Array], list[pa.Array]]], most: int = SLICE_CHARS) -> DataFrame:
    """``df`` with ``fields`` added, computed from ``column``; a column of such a name is replaced.

    ``compute()`` runs once a task and returns the function that gets each slice of the column,
    of ``most`` bytes unless a single text is longer.
    """
    kept = df.drop(*[f.name for f in fields if f.name != column])
    names = [f.name for f in fields]
    at = kept.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = compute()
        for batch in batches:
            for start, end in slices(batch.column(at), most):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *each(part.column(at))],
                                                 names=[*part.schema.names, *names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))
