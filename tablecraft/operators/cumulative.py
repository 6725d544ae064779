"""Cumulative dimensions: one row per entity and period carrying its whole history.

A :class:`CumulativeSpec` describes the model once; the same spec feeds the
yearly step (:func:`cumulative_step`), the one-pass rebuild
(:func:`cumulative_backfill`) and the single-period rebuild
(:func:`cumulative_snapshot`), so the three agree by construction.

Plan shape of the rebuilds: the rows are first reduced to one record per
entity and period, combined map-side so whole-row repeats collapse before they
shuffle, however many copies one entity has; the records, at most one per
period, are then gathered per entity into one period-sorted array. Every snapshot
is computed from that array with higher-order functions, so no second shuffle,
join or window is needed. The work per entity is quadratic in its number of
periods, which is also the size of the history the output must hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import tier
from tablecraft.sources.sinks import every_period


@dataclass(frozen=True)
class CumulativeSpec:
    """Shape of a cumulative dimension.

    keys            entity key columns of the input and output
    period          period column of the input rows
    items           input columns copied into each history element, in order; none
                    leaves the history empty, for models that only need tier and activity
    history         name of the output history array
    measure         input column that sets the tier
    cutoffs         ``(threshold, label)`` pairs for :func:`tier`, highest first
    default_tier    label for NULL measures and, with ``idle_tier='reset'``, idle periods
    tier_name       output tier column
    grouped         False: one row per period (differing rows: the smallest is
                    kept whole). True: many items per period; the tier measure is
                    the mean of their non-NULL values
    item_order      input columns that order the items of one period, before the rest
    item_filter     SQL predicate on an input row; rows failing it add no
                    history element but still count as activity and in the mean
    attributes      input columns whose latest non-NULL value is carried
    idle_tier       'carry' keeps the last active period's tier; 'reset' gives the default
    idle_count      output column counting periods since the last active one, or None
    active          output flag: the entity has a row in the period
    current         output period column
    """

    keys: tuple[str, ...]
    period: str
    items: tuple[str, ...]
    history: str
    measure: str
    cutoffs: tuple[tuple[float, str], ...]
    default_tier: str
    tier_name: str
    grouped: bool = False
    item_order: tuple[str, ...] = ()
    item_filter: str | None = None
    attributes: tuple[str, ...] = ()
    idle_tier: str = "carry"
    idle_count: str | None = None
    active: str = "is_active"
    current: str = "current_period"

    def output_columns(self) -> list[str]:
        cols = list(self.keys)
        if self.grouped:
            cols += [self.current, self.history, self.tier_name, self.active]
            if self.idle_count:
                cols.append(self.idle_count)
        else:
            cols += list(self.attributes) + [self.history, self.tier_name]
            if self.idle_count:
                cols.append(self.idle_count)
            cols += [self.current, self.active]
        return cols


def first_period(df: DataFrame, period: str, keys: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Earliest period overall, or per entity when ``keys`` are given."""
    return df.groupBy(*keys).agg(F.min(period).alias(name or f"first_{period}"))


def period_spine(
    df: DataFrame, keys: Sequence[str], period: str, end: int, name: str | None = None
) -> DataFrame:
    """One row per entity and period from its first period to ``end``.

    Idle periods are included; entities first seen after ``end`` have no rows.
    Built with ``explode(sequence(...))`` rather than a join to a period table.
    """
    out = name or period
    first = first_period(df, period, keys, "_first")
    return (
        first.where(F.col("_first") <= F.lit(end))
        .select(*keys, F.explode(F.sequence(F.col("_first"), F.lit(end))).alias(out))
    )


def _mean(values: Column) -> Column:
    """Mean of the non-NULL elements as a double; NULL when there are none."""
    kept = F.filter(values, lambda v: v.isNotNull())
    total = F.aggregate(kept, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double"))
    return F.when(F.size(kept) > 0, total / F.size(kept))


def _period_records(rows: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """One record per entity and period: ``_p``, ``_items``, ``_m`` and the attributes."""
    keys = list(spec.keys)
    payload = [c for c in rows.columns if c not in keys and c != spec.period]
    payload = list(spec.item_order) + [c for c in payload if c not in spec.item_order]
    keep = F.lit(True) if spec.item_filter is None else F.expr(spec.item_filter)
    rows = rows.withColumn("_keep", F.coalesce(keep, F.lit(False)))
    payload = payload + ["_keep"]
    grouped = rows.groupBy(*keys, spec.period).agg(
        F.array_sort(F.collect_set(F.struct(*payload))).alias("_rows")
    )

    def item(r: Column) -> Column:
        return F.struct(*[(F.col(spec.period) if c == spec.period else r[c]).alias(c) for c in spec.items])

    chosen = F.col("_rows")[0]
    if not spec.items:
        items = F.array().cast("array<int>")
    elif spec.grouped:
        items = F.transform(F.filter(F.col("_rows"), lambda r: r["_keep"]), item)
    else:
        items = F.filter(F.array(item(chosen)), lambda _: chosen["_keep"])
    if spec.grouped:
        measure = _mean(F.transform(F.col("_rows"), lambda r: r[spec.measure]))
        attrs = []
    else:
        measure = chosen[spec.measure]
        attrs = [chosen[a].alias(a) for a in spec.attributes]
    return grouped.select(
        *keys,
        F.col(spec.period).alias("_p"),
        items.alias("_items"),
        measure.alias("_m"),
        *attrs,
    )


def _histories(rows: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Per entity: ``_first`` period and ``_h``, its period records sorted by period."""
    keys = list(spec.keys)
    records = _period_records(rows, spec)
    rec = F.struct("_p", "_items", "_m", *spec.attributes)
    return records.groupBy(*keys).agg(
        F.min("_p").alias("_first"), F.array_sort(F.collect_list(rec)).alias("_h")
    )


def _has_value(field: str):
    return lambda r: r[field].isNotNull()


def _snapshot_columns(spec: CumulativeSpec, at: Column) -> list[Column]:
    """Snapshot columns for period ``at`` from the history array ``_h``."""
    upto = F.filter(F.col("_h"), lambda r: r["_p"] <= at)
    last = F.try_element_at(upto, F.lit(-1))
    active = last["_p"] == at
    labelled = tier(last["_m"], spec.cutoffs, spec.default_tier)
    if spec.idle_tier == "reset":
        labelled = F.when(active, labelled).otherwise(F.lit(spec.default_tier))
    cols = {
        spec.history: F.flatten(F.transform(upto, lambda r: r["_items"])),
        spec.tier_name: labelled,
        spec.active: active,
        spec.current: at,
    }
    if spec.idle_count:
        cols[spec.idle_count] = (at - last["_p"]).cast("int")
    for a in spec.attributes:
        cols[a] = F.try_element_at(F.filter(upto, _has_value(a)), F.lit(-1))[a]
    return [
        (F.col(c) if c in spec.keys else cols[c]).alias(c) for c in spec.output_columns()
    ]


def cumulative_backfill(rows: DataFrame, spec: CumulativeSpec, end: int, by_period: bool = False) -> DataFrame:
    """Every snapshot from each entity's first period to ``end``, in one pass.

    With ``by_period`` the histories are stored first and the rows come period
    by period, ready to be written to a table partitioned by period.
    """
    hist = _histories(rows.where(F.col(spec.period) <= F.lit(end)), spec)
    if by_period:
        spine = every_period(hist, "_first", end, "_at")
    else:
        spine = hist.withColumn("_at", F.explode(F.sequence(F.col("_first"), F.lit(end))))
    return spine.select(*_snapshot_columns(spec, F.col("_at")))


def cumulative_snapshot(rows: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """The single snapshot for ``period``, straight from the rows up to it."""
    hist = _histories(rows.where(F.col(spec.period) <= F.lit(period)), spec)
    return hist.select(*_snapshot_columns(spec, F.lit(period)))


def cumulative_step(prev: DataFrame, rows: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """Snapshot ``period`` from the stored snapshot of the period before and the rows of ``period``.

    Entities present in ``period`` append their new history, take their tier
    from the new measure, reset the idle count and are active. Absent ones keep
    their history, carry or reset their tier, count one more idle period and are
    inactive. Attributes take the newest non-NULL value. One full outer join on
    the key; an empty ``prev`` seeds the first period.
    """
    keys = list(spec.keys)
    today = _period_records(rows.where(F.col(spec.period) == F.lit(period)), spec)
    hist_type = prev.schema[spec.history].dataType
    empty = F.array().cast(hist_type)
    t = today.alias("t").hint("shuffle_hash")  # one period's rows: the histories need no sorting
    p = prev.alias("p")
    joined = p.join(t, on=keys, how="full")
    present = F.col("t._p").isNotNull()
    new_tier = tier(F.col("t._m"), spec.cutoffs, spec.default_tier)
    idle_tier = F.col(f"p.{spec.tier_name}") if spec.idle_tier == "carry" else F.lit(spec.default_tier)
    cols = {
        spec.history: F.concat(F.coalesce(F.col(f"p.{spec.history}"), empty), F.coalesce(F.col("t._items").cast(hist_type), empty)),
        spec.tier_name: F.when(present, new_tier).otherwise(idle_tier),
        spec.active: present,
        spec.current: F.lit(period),
    }
    if spec.idle_count:
        cols[spec.idle_count] = F.when(present, F.lit(0)).otherwise(F.col(f"p.{spec.idle_count}") + 1).cast("int")
    for a in spec.attributes:
        cols[a] = F.coalesce(F.col(f"t.{a}"), F.col(f"p.{a}"))
    return joined.select(
        *[(F.col(c) if c in keys else cols[c]).alias(c) for c in spec.output_columns()]
    ).select(*[F.col(f.name).cast(f.dataType) for f in prev.schema.fields])


def lapsed(snapshots: DataFrame, idle_count: str, n: int, period: str | None = None, as_of: int | None = None) -> DataFrame:
    """Snapshot rows idle for more than ``n`` periods; ``as_of`` narrows to one snapshot."""
    out = snapshots.where(F.col(idle_count) > F.lit(n))
    if as_of is not None and period:
        out = out.where(F.col(period) == F.lit(as_of))
    return out


def first_last_ratio(
    snapshots: DataFrame,
    history: str,
    field: str,
    period_field: str,
    tier_name: str,
    label: str,
) -> DataFrame:
    """For rows of one tier: first and latest history value and period, and latest / first.

    The ratio is computed in double; a zero first value divides by 1 instead,
    and a NULL on either side gives NULL.
    """
    first = F.try_element_at(F.col(history), F.lit(1))
    last = F.try_element_at(F.col(history), F.lit(-1))
    denom = F.when(first[field] == 0, F.lit(1.0)).otherwise(first[field].cast("double"))
    return snapshots.where(F.col(tier_name) == F.lit(label)).select(
        "*",
        first[field].alias(f"old_{field}"),
        first[period_field].alias(f"old_{period_field}"),
        last[field].alias(f"latest_{field}"),
        last[period_field].alias(f"latest_{period_field}"),
        (last[field].cast("double") / denom).alias("ratio"),
    )


def unnest_history(snapshots: DataFrame, keys: Sequence[str], history: str, flatten: bool = False) -> DataFrame:
    """One row per history element, kept as a struct or, with ``flatten``, as its fields."""
    if flatten:
        return snapshots.select(*keys, F.inline(history))
    return snapshots.select(*keys, F.explode(history).alias(history))
