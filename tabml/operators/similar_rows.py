"""A similarity join: pairs of rows whose measures all lie within a tolerance of each other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_pairs(rows: DataFrame, key: str, equal: Sequence[str], tolerances: Mapping[str, float], grid: Sequence[str]) -> DataFrame:
    """Pairs of different keys, the smaller first (``key``, ``other_<key>``), of which any two rows are alike.

    Alike rows are equal in the ``equal`` columns and differ by less than its tolerance in each measure; nulls match nothing. The measures of
    ``grid`` cut space into cells a tolerance wide. A row can only be like rows of its own and the adjoining cells. Of two adjoining cells
    one comes first, so one side of the join is copied only to its own cell and those that come after it. Cells make up the join key, so rows
    spread finely, and Spark splits a crowded cell among tasks.
    """
    columns = [*equal, *tolerances]
    distinct = rows.select(key, *columns).dropna().distinct()
    # A little wider than the tolerance, so that rounding can't put two alike rows two cells apart.
    cells = {c: F.floor(F.col(c) / (tolerances[c] * 1.001)) for c in grid}
    left = distinct.withColumns({f"_cell_{c}": cell for c, cell in cells.items()})
    right = distinct.withColumns({f"_cell_{c}": cell for c, cell in cells.items()})
    steps = [step for step in product((-1, 0, 1), repeat=len(grid)) if step >= (0,) * len(grid)]
    onward = F.array(*[F.struct(*[(F.col(f"_cell_{c}") + i).alias(f"_cell_{c}") for c, i in zip(grid, step, strict=True)]) for step in steps])
    right = right.select(key, *columns, F.inline(onward))
    right = right.withColumnsRenamed({c: f"other_{c}" for c in (key, *tolerances)})
    alike = F.col(key) != F.col(f"other_{key}")
    for c, tolerance in tolerances.items():
        alike &= F.abs(F.col(c) - F.col(f"other_{c}")) < tolerance
    joined = left.join(right, [*equal, *[f"_cell_{c}" for c in grid]]).where(alike)
    return joined.select(F.least(key, f"other_{key}").alias(key), F.greatest(key, f"other_{key}").alias(f"other_{key}")).distinct()
