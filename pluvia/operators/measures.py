"""Business measures over the order fact, evaluated as Spark aggregations.

A measure is an aggregate over the fact under a filter context: the group
keys ``by`` and the ``slicers`` (column -> allowed values).  Plain measures
filter by the slicers, then aggregate per group.  Measures marked
*context-replacing* compute their own filter on one column (for example
"revenue on rainy days" fixes ``is_rainy``); when the caller also groups or
slices on that column, the measure's own condition replaces the caller's
instead of intersecting with it, so that column is left out of the caller's
filter and grouping and the result is joined back null-safely.

Conventions: an empty sum or mean is NULL, an empty count is 0, and a safe
division ``div(a, b)`` returns 0 when ``b`` is NULL or 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REVENUE = "order_revenue"
TARGET_FACTOR = 1.15


def div(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is NULL or 0."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def pct(a: Column, b: Column) -> Column:
    return div(a, b) * F.lit(100.0)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def rev() -> Column:
    return F.sum(REVENUE)


@dataclass(frozen=True)
class Measure:
    """A named aggregate; ``replaces`` lists the columns whose filter it owns.

    With ``keeps`` it drops every filter but those on these columns.  With ``over`` it is the mean of ``expr``
    over the values of that column.
    """

    name: str
    expr: Callable[[], Column]
    replaces: tuple[str, ...] = ()
    keeps: tuple[str, ...] | None = None
    over: str | None = None

    def freed(self, context: set[str]) -> frozenset[str]:
        """The columns of the caller's context that this measure ignores."""
        return frozenset(context & set(self.replaces) if self.keeps is None else context - set(self.keeps))


def _rainy_rev() -> Column:
    return F.sum(F.when(F.col("is_rainy"), F.col(REVENUE)))


def _dry_rev() -> Column:
    return F.sum(F.when(~F.col("is_rainy"), F.col(REVENUE)))


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        Measure("total_revenue", rev),
        Measure("avg_ticket", lambda: F.avg("ticket_medio")),
        Measure("total_orders", lambda: F.count(F.lit(1))),
        Measure("avg_review", lambda: F.avg("review_score")),
        Measure("avg_delay", lambda: F.avg("delivery_delay_days")),
        Measure("rainy_revenue", _rainy_rev, ("is_rainy",)),
        Measure("dry_revenue", _dry_rev, ("is_rainy",)),
        Measure(
            "rain_lift_pct",
            lambda: pct(F.coalesce(_rainy_rev(), F.lit(0.0)) - _dry_rev(), _dry_rev()),
            ("is_rainy",),
        ),
        Measure("avg_order_temp", lambda: F.avg("temp_mean_c")),
        Measure("extreme_heat_orders", lambda: count_if(F.col("temp_band") == "Muito quente"), ("temp_band",)),
        Measure(
            "rainy_electronics_revenue",
            lambda: F.sum(F.when((F.col("main_category") == "electronics") & F.col("is_rainy"), F.col(REVENUE))),
            ("main_category", "is_rainy"),
        ),
        Measure("late_orders", lambda: count_if(F.col("is_late")), ("is_late",)),
        Measure(
            "rainy_avg_delay",
            lambda: F.avg(F.when(F.col("is_rainy"), F.col("delivery_delay_days"))),
            ("is_rainy",),
        ),
        Measure(
            "satisfaction_score",
            lambda: F.avg(F.when(F.col("review_score") > 0, F.col("review_score"))),
            ("review_score",),
        ),
        Measure("revenue_per_order_kpi", lambda: div(rev(), F.count(F.lit(1)))),
        Measure("revenue_target", lambda: rev() * F.lit(TARGET_FACTOR)),
        Measure("season_revenue", rev, keeps=("season",)),
        Measure("revenue_of_all_seasons", rev, ("season",)),
        Measure("category_mean_rain", lambda: F.avg("rain_mm"), over="main_category"),
    ]
}

# Percentages of one measure in another, each with its own filters.
RATIOS = {
    "late_pct": ("late_orders", "total_orders"),
    "season_share_pct": ("total_revenue", "revenue_of_all_seasons"),
    "target_attainment_pct": ("total_revenue", "revenue_target"),
}


def sliced(fact: DataFrame, slicers: dict[str, list]) -> DataFrame:
    """The rows whose columns hold one of the allowed values."""
    conds = [F.col(c).isin(*vals) for c, vals in slicers.items()]
    return fact.filter(reduce(lambda a, b: a & b, conds)) if conds else fact


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, NULL equal to NULL; both sides may come from the same table.

    Without keys ``right`` must be a global aggregate: exactly one row, so broadcasting it is bounded.
    """
    if not keys:
        return left.withColumn("_k", F.lit(1)).join(F.broadcast(right.withColumn("_k", F.lit(1))), "_k", "left").drop("_k")
    renamed = right.withColumnsRenamed({c: f"_key_{c}" for c in keys})
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys])
    return left.join(renamed, cond, "left").drop(*[f"_key_{c}" for c in keys])


def evaluate(fact: DataFrame, names: list[str], by: list[str] | None = None,
             slicers: dict[str, list] | None = None) -> DataFrame:
    """Evaluate measures per group of ``by`` under ``slicers`` (column -> allowed values).

    Measures that ignore the same columns of the caller's context are computed
    together, with those columns left out of the grouping and the slicers, and
    joined back on the remaining keys (null-safe).  Every row is a group of the
    sliced fact.
    """
    by, slicers = list(by or []), dict(slicers or {})
    context = set(by) | set(slicers)
    parts = {p: MEASURES[p] for n in names for p in RATIOS.get(n, (n,))}
    result = sliced(fact, slicers).groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    plans = dict.fromkeys((m.freed(context), m.over) for m in parts.values())
    # The measures that ignore nothing come first: their aggregate has a row for every group.
    for freed, over in sorted(plans, key=lambda p: (len(p[0]), p[1] or "", sorted(p[0]))):
        group = [m for m in parts.values() if (m.freed(context), m.over) == (freed, over)]
        keys = [c for c in by if c not in freed]
        rows = sliced(fact, {c: v for c, v in slicers.items() if c not in freed})
        if over:
            inner = rows.withColumn("_over", F.col(over)).groupBy(*keys, "_over").agg(*[m.expr().alias(m.name) for m in group])
            part = inner.groupBy(*keys).agg(*[F.avg(m.name).alias(m.name) for m in group])
        else:
            part = rows.groupBy(*keys).agg(*[m.expr().alias(m.name) for m in group])
            if not freed:
                result = part
                continue
        result = join_on_keys(result, part, keys)
    values = [pct(F.col(RATIOS[n][0]), F.col(RATIOS[n][1])).alias(n) if n in RATIOS else F.col(n) for n in names]
    return result.select(*by, *values)


def by_region(fact: DataFrame, name: str) -> DataFrame:
    """One measure per region found in the fact."""
    return evaluate(fact, [name], ["region"])


# ---------------------------------------------------------------------------
# Window-based measures over already aggregated rows.


def partition_total(value: str, kept: list[str]) -> Column:
    """A coarser total repeated on each finer row."""
    return F.sum(value).over(Window.partitionBy(*kept))


def share_of_total(value: str, kept: list[str]) -> Column:
    """``value`` over its total within ``kept`` groups, times 100; 0 if the total is NULL or 0."""
    return pct(F.col(value), partition_total(value, kept))


def calendar_shift(value: str, order_index: str, offset: int, by: tuple[str, ...] = ()) -> Column:
    """The value ``offset`` steps earlier on a gap-free calendar index.

    A range frame looks up exactly ``index - offset``, so a missing period
    yields NULL instead of silently using the previous present row.
    """
    w = Window.partitionBy(*by).orderBy(order_index).rangeBetween(-offset, -offset)
    return F.max(value).over(w)


def running_ytd(value: str, year: str, day: str, by: tuple[str, ...] = ()) -> Column:
    """Running sum restarting each calendar year."""
    w = Window.partitionBy(*by, year).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w)


def top_n_with_ties(df: DataFrame, partition: list[str], value: str, n: int = 1) -> DataFrame:
    """Rows whose ``value`` ranks within the top ``n`` of their partition, ties kept."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.filter(F.col(value).isNotNull()).withColumn("_rank", F.rank().over(w)).filter(
        F.col("_rank") <= n
    ).drop("_rank")
