"""What differs between two states of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes(old: DataFrame, new: DataFrame, key: str, shown: str) -> DataFrame:
    """One row per ``key`` (unique, not null) whose row was added, removed or changed between ``old`` and ``new``.

    ``changed_columns`` names the columns that differ, in order, where both have the
    key; two nulls are equal. ``old_<shown>`` and ``new_<shown>`` are the values of
    the column ``shown``. One join on the key; rows that are equal end there.
    """
    columns = sorted(c for c in old.columns if c != key)
    before, after = (df.select(F.col(key), F.struct(*columns).alias(side)) for df, side in ((old, "before"), (new, "after")))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns)))
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    joined = before.join(after, key, "full").withColumn("changed_columns", F.when(both, differing).otherwise(F.array().cast("array<string>")))
    return joined.withColumn("change", change).where("change IS NOT NULL").select(
        key, "change", F.col(f"before.{shown}").alias(f"old_{shown}"), F.col(f"after.{shown}").alias(f"new_{shown}"), "changed_columns"
    )
