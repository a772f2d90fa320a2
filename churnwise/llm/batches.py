"""Small helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS_AT_ONCE = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches so that only a few hundred texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Every text as UTF-8 bytes; a null text is an empty one."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
