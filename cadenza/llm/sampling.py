"""Bounded samples of different texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_texts(rows: DataFrame, count: int, by: str | None = None) -> DataFrame:
    """At most ``count`` different values of ``text``, or as many for each value of ``by``, with their other columns.

    Texts are chosen by hash, so reruns agree, and a text counts once however often it was copied.
    Only hashes are ranked; the texts themselves move once they are chosen.
    """
    keys = [by, "hash"] if by else ["hash"]
    rows = rows.withColumn("hash", F.xxhash64("text"))
    hashes = rows.select(keys).distinct()
    if by:
        order = Window.partitionBy(by).orderBy("hash")
        chosen = hashes.withColumn("at", F.row_number().over(order)).where(F.col("at") <= count).drop("at")
    else:
        chosen = hashes.orderBy("hash").limit(count)
    return rows.join(F.broadcast(chosen), keys).dropDuplicates(keys).drop("hash")
