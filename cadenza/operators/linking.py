"""Clusters of catalog works linked by song identity or by cleaned code.

Every work points to at most two tokens (its song identity and its cleaned
code), and every token links its works to the smallest of them, so the graph has
at most two edges per work however many works share a token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.keys import primary_artist
from cadenza.operators.components import connected_components

# Characters ignored when comparing codes: whitespace (Python's definition), dots and hyphens.
_CODE_NOISE = r"(?U)[\s\x{1c}-\x{1f}.\-]"


def clean_code(iswc: Column | str) -> Column:
    """A code with all whitespace, dots and hyphens removed, upper-cased."""
    c = F.col(iswc) if isinstance(iswc, str) else iswc
    return F.upper(F.regexp_replace(c, _CODE_NOISE, ""))


def link_tokens(catalog: DataFrame) -> DataFrame:
    """``(work_id, token)`` edges: the song identity for titled works, the cleaned code for coded ones."""
    song = F.when(
        F.length("title_normalized") > 0,
        F.concat(F.lit("song:"), F.to_json(F.struct("title_normalized", primary_artist("artists").alias("a")))),
    )
    code = F.when(F.length("iswc") > 0, F.concat(F.lit("code:"), clean_code("iswc")))
    return catalog.select("work_id", F.explode(F.array_compact(F.array(song, code))).alias("token"))


def link_works(catalog: DataFrame) -> DataFrame:
    """Per catalog work: ``cluster_id`` (smallest work id in its cluster) and ``cluster_size``."""
    tokens = link_tokens(catalog)
    leaders = tokens.groupBy("token").agg(F.min("work_id").alias("leader"))
    labels = connected_components(tokens.join(leaders, "token").select("work_id", "leader"))
    works = catalog.select("work_id").join(labels.withColumnRenamed("node", "work_id"), "work_id", "left")
    works = works.select("work_id", F.coalesce("component", "work_id").alias("cluster_id"))
    sizes = works.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return works.join(sizes, "cluster_id").select("work_id", "cluster_id", "cluster_size")
