"""Small pieces of the record batches that Spark hands to Python."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
