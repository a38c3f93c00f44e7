"""Numbers and running totals within groups of any size.

A window over a whole group puts the group into one task. Here a group is cut
into pieces first: each piece is worked on by itself, and what came before it is
added from the pieces' totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import work_dir
from cadenza.sources.catalog import stage

#: Places that make up one piece of a group in ``running``.
PIECE = 1 << 16

_ALL_BEFORE = (Window.unboundedPreceding, -1)


def numbered(rows: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "at") -> DataFrame:
    """``rows`` with ``name``: their number from 1 among the rows of equal ``by``, in ``order``, without gaps.

    Rows are sorted into ranges, so a large group spans several tasks. Equal rows
    are told apart by where they are stored, which makes no difference to the result.
    """
    spread = rows.withColumn("_row", F.monotonically_increasing_id())
    spread = spread.repartitionByRange(*by, *order, "_row").withColumn("_piece", F.spark_partition_id())
    spread = stage(spread, work_dir(rows.sparkSession, "numbering"))
    sizes = spread.groupBy(*by, "_piece").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*by).orderBy("_piece").rowsBetween(*_ALL_BEFORE))
    starts = sizes.select(*by, "_piece", F.coalesce(before, F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*by, "_piece").orderBy(*order, "_row"))
    joined = spread.withColumn("_inside", inside).join(starts, [*by, "_piece"])
    return joined.select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name))


#: How ``running`` folds numbers: an aggregate function, and what joins two of its results.
SUM = (F.sum, Column.__add__)
XOR = (F.bit_xor, Column.bitwiseXOR)


def running(rows: DataFrame, by: str, place: str, totals: dict[str, tuple[tuple[Callable, Callable], str]]) -> DataFrame:
    """``rows`` with totals over the earlier places of the same ``by``; the own row is left out, and nothing before gives 0.

    ``place`` numbers the rows of a group. ``totals`` maps the name of each new
    column to ``SUM`` or ``XOR`` and the column of whole numbers that it folds.
    """
    pieces = rows.withColumn("_piece", F.floor(F.col(place) / PIECE))
    whole = pieces.groupBy(by, "_piece").agg(*(fold(c).alias(f"_{name}") for name, ((fold, _), c) in totals.items()))
    earlier = Window.partitionBy(by).orderBy("_piece").rowsBetween(*_ALL_BEFORE)
    whole = whole.select(by, "_piece", *(F.coalesce(fold(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name, ((fold, _), _c) in totals.items()))
    inside = Window.partitionBy(by, "_piece").orderBy(place).rowsBetween(*_ALL_BEFORE)
    pieces = pieces.select("*", *(F.coalesce(fold(c).over(inside), F.lit(0)).alias(name) for name, ((fold, _), c) in totals.items()))
    joined = pieces.join(whole, [by, "_piece"])
    return joined.select(*rows.columns, *(join(F.col(f"_{name}"), F.col(name)).alias(name) for name, ((_, join), _c) in totals.items()))
