"""Queue messages announcing uploads: one row per announced file, failures kept apart.

A message body is JSON; of a repeated key the last value counts. Not JSON, JSON
null, a number or a boolean fails the message; an object without ``Records``, an
array or a string is skipped silently. Each element of ``Records`` must hold text
at ``s3.bucket.name`` and ``s3.object.key``; at the first element that does not,
the message fails, while the elements before it still count. Redeliveries of a
message carry the same body and count once. Bodies are parsed once per message in
Arrow batches, after the one shuffle that merges redeliveries.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text_at(element: object, *path: str) -> str | None:
    for name in path:
        element = element.get(name) if isinstance(element, dict) else None
    # Half of a surrogate pair is valid in JSON, but not in a column of text.
    return element.encode("utf-8", "replace").decode() if isinstance(element, str) else None


def read_body(body: str | None) -> tuple[list[dict], str | None]:
    """The files that a message announces, in order, and why it fails, if it does."""
    try:
        document = json.loads(body or "", parse_constant=_no_constant, parse_int=float)
    except (ValueError, RecursionError):
        return [], "body is not JSON"
    if document is None or isinstance(document, (bool, float)):
        return [], "body is JSON, but neither an object, a list nor text"
    if not isinstance(document, dict) or "Records" not in document:
        return [], None
    if not isinstance(document["Records"], list):
        return [], "Records is not a list"
    files = []
    for at, element in enumerate(document["Records"]):
        bucket, key = _text_at(element, "s3", "bucket", "name"), _text_at(element, "s3", "object", "key")
        if bucket is None or key is None:
            return files, f"record {at} lacks s3.bucket.name or s3.object.key"
        files.append({"record_index": at, "bucket": bucket, "object_key": key})
    return files, None


_ANNOUNCED = T.StructType([T.StructField("record_index", T.IntegerType()), T.StructField("bucket", T.StringType()), T.StructField("object_key", T.StringType())])
_READ = T.StructType([T.StructField("records", T.ArrayType(_ANNOUNCED)), T.StructField("reason", T.StringType())])


@F.pandas_udf(_READ)
def _read_bodies(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_body(body) for body in bodies], columns=["records", "reason"])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``: the first delivery's body, the delivery count and the first receipt time."""
    return messages.groupBy("message_id").agg(
        F.min_by("body", F.struct("received_at", "receive_count")).alias("body"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Per distinct message: the announced ``records`` (index, bucket, key) kept, and ``reason`` when it failed."""
    parsed = distinct_messages(messages).withColumn("read", _read_bodies("body"))
    return parsed.select("message_id", "deliveries", "first_received_at", "read.records", "read.reason")


def explode_arrivals(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(announced, failed)``: one row per announced file, and one per failed message."""
    parsed = parse_bodies(messages)
    announced = parsed.select("message_id", "first_received_at", F.explode("records").alias("r")).select(
        "message_id", F.col("r.record_index").cast("int").alias("record_index"), "r.bucket", "r.object_key", "first_received_at"
    )
    failed = parsed.where(F.col("reason").isNotNull()).select("message_id", "deliveries", "reason")
    return announced, failed


def dispatch(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct announced files with first announcement time, announcing messages and whether they landed."""
    announced, _ = explode_arrivals(messages)
    files = announced.groupBy("bucket", "object_key").agg(
        F.min("first_received_at").alias("first_received_at"), F.count_distinct("message_id").alias("messages")
    )
    landed = listing.select(F.col("path").alias("object_key")).distinct().withColumn("landed", F.lit(True))
    return files.join(landed, "object_key", "left").select(
        "bucket", "object_key", "first_received_at", F.col("messages").cast("bigint"), F.coalesce("landed", F.lit(False)).alias("landed")
    )
