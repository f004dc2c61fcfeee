"""All combinations of several tables per key, spread evenly over tasks.

Joining k tables on one key multiplies their rows.  A key with two large sides
gives far more rows than either side has, so splitting one side at a time does
not help.  Here a key is given a grid of cells by the *product* of its sides:
a row goes to the cells of its own slice along its side and to all slices
along the others, and every combination meets in exactly one cell.

All tables are joined on the same (key, cell), so each is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpointed

_CELL = "_gr_cell"
_SIDE = "_gr_side"


def _sizes(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Rows of each side per key (``n0``, ``n1`` ...), for keys of the first."""
    counts = [F.count(F.when(F.col(_SIDE) == i, F.lit(1))).alias(f"n{i}") for i in range(count)]
    return rows.groupBy(key).agg(*counts).where(F.col("n0") > 0)


def _grids(sizes: DataFrame, key: str, count: int, rows_per_task: int) -> DataFrame:
    """Keys whose combinations exceed ``rows_per_task``, with the number of
    slices along each side (``s0``, ``s1`` ...)."""
    product = reduce(lambda a, b: a * b, [F.greatest(F.col(f"n{i}"), F.lit(1)).cast("double") for i in range(count)])
    grids = sizes.withColumn("_gr_left", F.ceil(product / rows_per_task)).where(F.col("_gr_left") > 1)
    for i in range(count):
        grids = grids.withColumn(f"s{i}", F.least(F.greatest(f"n{i}", F.lit(1)), "_gr_left").cast("int"))
        grids = grids.withColumn("_gr_left", F.ceil(F.col("_gr_left") / F.col(f"s{i}")))
    return grids.select(key, *[f"s{i}" for i in range(count)])


def _cells(i: int, count: int, own: Column) -> Column:
    """The cells of slice ``own`` along side ``i``: all slices of the others."""

    def along(cells: Column, slices: Column, size: Column) -> Column:
        return F.flatten(F.transform(cells, lambda cell: F.transform(slices, lambda s: cell * size + s)))

    cells = F.array(F.lit(0))
    for j in range(count):
        size = F.col(f"s{j}")
        cells = along(cells, F.array(own) if j == i else F.sequence(F.lit(0), size - 1), size)
    return cells


def combinations(
    sides: list[DataFrame], key: str, rows_per_task: int = 1_000_000, most_sent: int = 100_000
) -> DataFrame:
    """For every key of the first of ``sides``, all combinations of its rows
    with those of each other side.  A side without rows for the key counts as
    one row of nulls.  Other columns need different names.

    The sides are computed once and kept in the shared folder.  Up to
    ``most_sent`` grids are sent to all tasks; more are joined by a shuffle.
    """
    count = len(sides)
    tagged = [side.withColumn(_SIDE, F.lit(i)) for i, side in enumerate(sides)]
    rows = checkpointed(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged))
    sizes = checkpointed(_sizes(rows, key, count))
    grids = checkpointed(_grids(sizes, key, count, rows_per_task))
    if grids.count() <= most_sent:
        grids = F.broadcast(grids)
    placed = []
    for i, side in enumerate(sides):
        columns = [c for c in side.columns if c != key]
        missing = sizes.where(F.col(f"n{i}") == 0).select(key)
        whole = rows.where(F.col(_SIDE) == i).select(key, *columns).unionByName(missing, allowMissingColumns=True)
        slice_of = F.pmod(F.xxhash64(*columns), F.col(f"s{i}")).cast("int")
        cells = F.when(F.col("s0").isNull(), F.array(F.lit(0))).otherwise(_cells(i, count, slice_of))
        placed.append(whole.join(grids, key, "left").select(key, *columns, F.explode(cells).alias(_CELL)))
    return reduce(lambda a, b: a.join(b, [key, _CELL]), placed).drop(_CELL)
