"""Reading Arrow batches a few rows at a time, so that long texts are not all Python strings at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def rows_of(columns: list[pa.Array], step: int = 256) -> Iterator[tuple]:
    """The rows of ``columns`` as tuples of Python values, converted ``step`` at a time."""
    for at in range(0, len(columns[0]), step):
        yield from zip(*[column.slice(at, step).to_pylist() for column in columns], strict=True)
