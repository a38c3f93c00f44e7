"""Data-quality rules, their evaluation in one pass, and the gate that stops a write.

Rules are plain objects with the text of the rule language. ``evaluate``
computes every rule of a set with one grouped aggregation (grouped by the
column of the uniqueness rule, with map-side partial aggregation, so a hot
value is pre-aggregated before the shuffle) and returns one outcome per rule.
Only those few outcome numbers reach the Spark driver.

Definitions: an empty string is complete; null has length 0; uniqueness is the
share of rows whose value occurs exactly once, null being a value; a rule on a
missing column fails rather than raises; on empty input the completeness,
length and uniqueness rules pass and a row-count rule fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSED = "Passed"
FAILED = "Failed"


@dataclass(frozen=True)
class ColumnExists:
    column: str

    @property
    def text(self) -> str:
        return f'ColumnExists "{self.column}"'


@dataclass(frozen=True)
class IsComplete:
    column: str

    @property
    def text(self) -> str:
        return f'IsComplete "{self.column}"'


@dataclass(frozen=True)
class ColumnLength:
    column: str
    greater_than: int

    @property
    def text(self) -> str:
        return f'ColumnLength "{self.column}" > {self.greater_than}'


@dataclass(frozen=True)
class Uniqueness:
    column: str
    threshold: float = 1.0

    @property
    def text(self) -> str:
        return f'Uniqueness "{self.column}" = {self.threshold}'


@dataclass(frozen=True)
class RowCount:
    greater_than: int

    @property
    def text(self) -> str:
        return f"RowCount > {self.greater_than}"


Rule = ColumnExists | IsComplete | ColumnLength | Uniqueness | RowCount

# The bulk refinement's rule set, in its order.
BULK_RULES: tuple[Rule, ...] = (
    ColumnExists("business_key"),
    ColumnExists("title_normalized"),
    IsComplete("title_normalized"),
    IsComplete("artist_primary"),
    ColumnLength("title_normalized", 0),
    Uniqueness("business_key", 1.0),
    RowCount(0),
)


@dataclass(frozen=True)
class Outcome:
    rule: str
    outcome: str
    failure_reason: str | None
    metric: float | None

    @property
    def passed(self) -> bool:
        return self.outcome == PASSED


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("metric", T.DoubleType()),
    ]
)


class DataQualityGateFailed(Exception):
    """Raised before any write when at least one rule did not pass."""

    def __init__(self, outcomes: Sequence[Outcome]):
        self.outcomes = list(outcomes)
        failed = [o for o in self.outcomes if not o.passed]
        self.failed = failed
        listed = "; ".join(f"{o.rule}: {o.failure_reason}" for o in failed)
        super().__init__(f"DataQualityGateFailed: {len(failed)} rule(s) failed: {listed}")


def _row_indicators(df: DataFrame, rules: Sequence[Rule]) -> dict[str, object]:
    """Per-rule 0/1 row indicators of a violation, for the rules that need one."""
    present = set(df.columns)
    out = {}
    for i, rule in enumerate(rules):
        if isinstance(rule, IsComplete) and rule.column in present:
            out[f"v{i}"] = F.col(rule.column).isNull().cast("long")
        elif isinstance(rule, ColumnLength) and rule.column in present:
            out[f"v{i}"] = (F.coalesce(F.length(rule.column), F.lit(0)) <= rule.greater_than).cast("long")
    return out


def _aggregate(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Row count, violation counts and singleton-group counts for a rule set, in one job per grouping column."""
    present = set(df.columns)
    indicators = _row_indicators(df, rules)
    unique_cols = list(dict.fromkeys(r.column for r in rules if isinstance(r, Uniqueness) and r.column in present))
    sums = [F.sum(c).alias(name) for name, c in indicators.items()]
    metrics: dict[str, int] = {}
    if not unique_cols:
        row = df.agg(F.count(F.lit(1)).alias("rows"), *sums).first()
        metrics.update({k: (v or 0) for k, v in row.asDict().items()})
        return metrics
    for j, col in enumerate(unique_cols):
        per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"), *(sums if j == 0 else []))
        totals = [F.sum("n").alias("rows"), F.sum(F.when(F.col("n") == 1, F.col("n"))).alias(f"u:{col}")]
        if j == 0:
            totals += [F.sum(name).alias(name) for name in indicators]
        row = per_value.agg(*totals).first()
        metrics.update({k: (v or 0) for k, v in row.asDict().items()})
    return metrics


def evaluate(df: DataFrame, rules: Sequence[Rule] = BULK_RULES) -> list[Outcome]:
    """Evaluate ``rules`` on ``df``; one outcome per rule, in rule order."""
    present = set(df.columns)
    m = _aggregate(df, rules)
    rows = m["rows"]
    outcomes = []
    for i, rule in enumerate(rules):
        column = getattr(rule, "column", None)
        if column is not None and column not in present:
            outcomes.append(Outcome(rule.text, FAILED, f"Column {column} does not exist", None))
            continue
        if isinstance(rule, ColumnExists):
            outcomes.append(Outcome(rule.text, PASSED, None, None))
        elif isinstance(rule, IsComplete):
            bad = m[f"v{i}"]
            value = 1.0 if rows == 0 else (rows - bad) / rows
            reason = None if bad == 0 else f"Completeness of {column} is {value:.4f}: {bad} null value(s) in {rows} rows"
            outcomes.append(Outcome(rule.text, PASSED if bad == 0 else FAILED, reason, value))
        elif isinstance(rule, ColumnLength):
            bad = m[f"v{i}"]
            value = 1.0 if rows == 0 else (rows - bad) / rows
            reason = None if bad == 0 else f"{bad} of {rows} values of {column} are not longer than {rule.greater_than}"
            outcomes.append(Outcome(rule.text, PASSED if bad == 0 else FAILED, reason, value))
        elif isinstance(rule, Uniqueness):
            unique = m[f"u:{column}"]
            value = 1.0 if rows == 0 else unique / rows
            ok = unique == rows if rule.threshold == 1.0 else value >= rule.threshold
            reason = None if ok else f"Uniqueness of {column} is {value:.4f}, required {rule.threshold}"
            outcomes.append(Outcome(rule.text, PASSED if ok else FAILED, reason, value))
        elif isinstance(rule, RowCount):
            ok = rows > rule.greater_than
            reason = None if ok else f"Row count {rows} is not greater than {rule.greater_than}"
            outcomes.append(Outcome(rule.text, PASSED if ok else FAILED, reason, float(rows)))
    return outcomes


def outcomes_frame(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """The outcomes as a DataFrame of ``rule, outcome, failure_reason, metric``."""
    return spark.createDataFrame([(o.rule, o.outcome, o.failure_reason, o.metric) for o in outcomes], OUTCOME_SCHEMA)


def enforce(outcomes: Sequence[Outcome]) -> None:
    """Raise ``DataQualityGateFailed`` when any rule did not pass."""
    if any(not o.passed for o in outcomes):
        raise DataQualityGateFailed(outcomes)
