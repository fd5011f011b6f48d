"""Point-in-time features: lags and trailing statistics from what was known on each date.

Definitions. A panel has an *axis*: its sorted distinct dates d[1] < ... < d[T]. For a spine
row (q, e) and a delay ``skip`` in calendar days, the anchor k is the number of axis dates
with d + skip <= q (k stays at T after the last axis date). A window of N covers axis
positions max(1, k-N+1) .. k, so N counts dates on which the feed had data for any entity,
neither calendar days nor the entity's own rows. Lag n is the entity's value at position
max(1, k-n+1), with no search further back.

Missing values. ``k = 0`` or an entity outside the universe gives the feature's ``fill``.
Inside the universe with nothing in the window, mean / median / min / max / variance /
quantiles are NULL, sums and counts are 0 and lags are ``fill``.

Plan. The axis is numbered once (one row per calendar day at most, so a single-partition
window over it is harmless). Panel rows get their position and spine rows their anchor by
broadcast joins against that small table. The rows of all panels and the spine are then
unioned, with a panel's measures in one array, and shuffled once, by entity. Changes and
custom reducers are range frames of a window; every other reducer is computed per entity by
``panelcast.functions.ranges``, whose cost hardly grows with N and whose arithmetic is the
same for every N. A panel is unique on (date, entity), so an entity has at most one panel row
and one spine row for each calendar day, however skewed the feed is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.ranges import range_quantiles, range_statistic

UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class Feature:
    """One point-in-time feature of a panel column.

    ``reducer`` is one of ``mean``, ``sum``, ``count``, ``max``, ``min``, ``var``, ``median``,
    ``quantile`` (with ``q``), ``lag`` (``n`` is the lag), ``changes`` (adjacent changes),
    ``lastmean`` (mean over exactly N positions, else the value at position 1) or ``custom``
    (``agg(column, window)`` returns a Column built from aggregates placed over ``window``,
    e.g. ``F.percentile(c, .75).over(w) - F.percentile(c, .25).over(w)``; a grouped-aggregate
    pandas UDF works the same way).
    """

    column: str
    reducer: str
    n: int
    fill: float | None = None
    name: str | None = None
    q: float | None = None
    agg: Callable[[Column, object], Column] | None = None

    @property
    def out(self) -> str:
        if self.name:
            return self.name
        if self.reducer == "lag":
            return f"{self.column}_lag{self.n}"
        if self.reducer == "quantile":
            return f"{self.column}_q{int(round(self.q * 100)):02d}_{self.n}"
        return f"{self.column}_{self.reducer}{self.n}"


def number_axis(axis: DataFrame, date: str = "date") -> DataFrame:
    """(date, _k): axis dates numbered 1..T in date order."""
    return axis.select(date).distinct().select(date, F.row_number().over(Window.orderBy(date)).alias("_k"))


def anchor_positions(axis: DataFrame, query_dates: DataFrame, skip: int = 0, date: str = "date") -> DataFrame:
    """(date, _k, anchor_date) for each distinct query date.

    An as-of join without a range join: axis dates shifted by ``skip`` and query dates are
    merged into one ordered list, and k is the running count of axis entries at or before
    each query date. Both inputs hold at most one row per calendar day.
    """
    a = axis.select(date).distinct().select(
        F.date_add(F.col(date), skip).alias("_t"), F.lit(1).alias("_is_axis"),
        F.col(date).alias("_d"), F.lit(None).cast("date").alias("_q"))
    q = query_dates.select(date).distinct().select(
        F.col(date).alias("_t"), F.lit(0).alias("_is_axis"),
        F.lit(None).cast("date").alias("_d"), F.col(date).alias("_q"))
    w = Window.orderBy("_t", F.col("_is_axis").desc()).rowsBetween(UNBOUNDED, Window.currentRow)
    merged = a.unionByName(q).select(
        "_q", "_is_axis", F.sum("_is_axis").over(w).alias("_k"), F.max("_d").over(w).alias("anchor_date"))
    return merged.where(F.col("_is_axis") == 0).select(
        F.col("_q").alias(date), F.col("_k").cast("int").alias("_k"), "anchor_date")


RANGED = ("mean", "sum", "count", "max", "min", "var", "median", "quantile")


def _is_framed(f: Feature, column: T.DataType) -> bool:
    """Whether a feature needs range frames: it sees rows as Spark does, or its value is not a DOUBLE."""
    if f.reducer == "lag":
        return not (isinstance(column, T.DoubleType) or isinstance(column, T.NumericType) and isinstance(f.fill, float))
    return f.reducer in ("custom", "changes")


def _framed(f: Feature, w, value_at_1: dict[str, Column]) -> Column:
    """Features that are range frames of the entity's window."""
    x = F.col(f.column)
    if f.reducer == "custom":
        return f.agg(x, w.rangeBetween(1 - f.n, 0))
    if f.reducer == "lag":
        at = F.max(x).over(w.rangeBetween(1 - f.n, 1 - f.n))
        return F.when(F.col("_k") - f.n + 1 >= 1, at).otherwise(value_at_1[f.column])
    raise ValueError(f"unknown reducer {f.reducer}")


def _apply_fill(f: Feature, c: Column, blank: Column) -> Column:
    """Fill rules: ``blank`` (k = 0 or outside the universe) gives fill; else by reducer."""
    fill = F.lit(f.fill)
    if f.reducer == "changes":
        c = F.coalesce(c, F.lit(0))
    elif f.reducer == "lag":
        c = F.coalesce(c, fill) if f.fill is not None else c
    return F.when(blank, fill).otherwise(c)


def _numbers(lists: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries of equally long lists as a matrix, and which of them are not NULL."""
    entries = lists.combine_chunks().flatten()
    return (entries.fill_null(0).to_numpy(zero_copy_only=False).reshape(-1, width),
            entries.is_valid().to_numpy(zero_copy_only=False).reshape(-1, width))


def _panel_statistics(axis: np.ndarray, x: np.ndarray, known: np.ndarray, columns: Sequence[str], anchors: np.ndarray,
                      blank: np.ndarray, features: Sequence[Feature]) -> list[pa.Array]:
    """Each feature of an entity's panel rows (``axis`` positions in rising order) for every anchor.

    Columns that share a reducer and a window are computed together.
    """
    done: dict[tuple, tuple[dict[str, int], np.ndarray]] = {}

    def statistic(kind: str, f: Feature) -> np.ndarray:
        at = f.reducer == "lag"
        if (kind, f.n, at) not in done:
            users = {"sum": ("sum", "mean", "lastmean"), "count": ("lag",) if at else (*RANGED, "lastmean")}.get(kind, ("lag",) if at else (kind,))
            same = sorted({columns.index(g.column) for g in features if g.n == f.n and g.reducer in users})
            last = np.maximum(anchors - f.n + 1, 1) if at else anchors
            begin = np.searchsorted(axis, last - 1 if at else anchors - f.n, "right")
            done[kind, f.n, at] = {columns[i]: j for j, i in enumerate(same)}, range_statistic(
                kind, x[:, same], known[:, same], begin, np.searchsorted(axis, last, "right"))
        place, values = done[kind, f.n, at]
        return values[:, place[f.column]]

    def value(f: Feature) -> pa.Array:
        count = statistic("count", f)
        missing = count == 0
        if f.reducer == "count":
            out, missing = count, np.zeros(len(count), bool)
        elif f.reducer == "sum":
            out, missing = statistic("sum", f), np.zeros(len(count), bool)
        elif f.reducer in ("mean", "lastmean"):
            out = statistic("sum", f) / np.maximum(count, 1)
        elif f.reducer in ("median", "quantile"):
            i = columns.index(f.column)
            before = np.concatenate([[0], np.cumsum(known[:, i])])
            begin, end = np.searchsorted(axis, anchors - f.n, "right"), np.searchsorted(axis, anchors, "right")
            q = np.full(len(anchors), 0.5 if f.reducer == "median" else f.q)
            out = range_quantiles(x[known[:, i], i], before[begin], before[end], q)
        else:
            out = statistic("max" if f.reducer == "lag" else f.reducer, f)
        if f.reducer == "lastmean":  # while history is shorter, the value at the first position
            i, short = columns.index(f.column), anchors < f.n
            first = x[(axis == 1) & known[:, i], i]
            out, missing = np.where(short, first.max(initial=-np.inf), out), np.where(short, not len(first), missing)
        filled = blank | missing if f.reducer == "lag" else blank
        if f.fill is None:
            missing = missing | filled
        else:
            out, missing = np.where(filled, f.fill, out), missing & ~filled
        return pa.array(out, _arrow_type(f), mask=missing)

    return [value(f) for f in features]


def _is_whole(f: Feature) -> bool:
    return f.reducer == "count" and not isinstance(f.fill, float)


def _arrow_type(f: Feature) -> pa.DataType:
    return pa.int64() if _is_whole(f) else pa.float64()


def _change_events(panel: DataFrame, entity: list[str], column: str) -> DataFrame:
    """Adjacent-change events of one column on the dense axis, from the sparse panel.

    Positions without a row count as NULL; NULL equals NULL and differs from any value. A
    row at position i emits an event at i for the pair (i-1, i), and, when the next row is
    not at i+1, an event at i+1 for the pair (i, i+1) (its value against NULL).
    """
    w = Window.partitionBy(*entity).orderBy("_k")
    x = F.col(column)
    prev_k, prev_x = F.lag("_k").over(w), F.lag(x).over(w)
    next_k = F.lead("_k").over(w)
    enter = (F.when(F.col("_k") == 1, F.lit(0))
             .when(prev_k == F.col("_k") - 1, F.when(~prev_x.eqNullSafe(x), 1).otherwise(0))
             .otherwise(F.when(x.isNotNull(), 1).otherwise(0)))
    leave = F.when(next_k.isNull() | (next_k != F.col("_k") + 1), F.when(x.isNotNull(), 1).otherwise(0))
    ev = panel.select(*entity, "_k", enter.alias("_enter"), leave.alias("_leave"))
    return (ev.select(*entity, "_k", F.col("_enter").alias("_chg"))
            .unionByName(ev.where(F.col("_leave").isNotNull())
                         .select(*entity, (F.col("_k") + 1).alias("_k"), F.col("_leave").alias("_chg"))))


@dataclass(frozen=True)
class Block:
    """Features of one panel, as known ``skip`` days before each spine date.

    ``axis`` defaults to the panel's own dates; pass it when the panel was filtered after the axis was fixed.
    """

    panel: DataFrame
    features: Sequence[Feature]
    skip: int = 0
    axis: DataFrame | None = None

    def numbered(self, date: str) -> DataFrame:
        return number_axis(self.axis if self.axis is not None else self.panel.select(date), date)


def _mark_universe(spine: DataFrame, universe: DataFrame | None, entity: list[str]) -> DataFrame:
    if universe is None:
        return spine.withColumn("_in_u", F.lit(True))
    return spine.join(universe.select(*entity).distinct().withColumn("_in_u", F.lit(True)), entity, "left")


def _framed_features(block: Block, spine: DataFrame, ent: list[str], date: str, universe: DataFrame | None, keep: Sequence[str]) -> DataFrame:
    """Spine keys, ``keep`` columns and the features of a block that need range frames."""
    panel, features, numbered = block.panel, block.features, block.numbered(date)
    anchors = anchor_positions(numbered.select(date), spine.select(date), block.skip, date).select(date, "_k")
    cols = sorted({f.column for f in features})
    p = panel.join(F.broadcast(numbered), date).select(*ent, "_k", *cols, F.lit(False).alias("_spine"))
    s = _mark_universe(spine.select(date, *ent, *keep).join(F.broadcast(anchors), date), universe, ent)
    rows = p.unionByName(s.select(*ent, "_k", F.lit(True).alias("_spine"), F.col(date).alias("_q"), *keep, "_in_u"), allowMissingColumns=True)
    change_feats = [f for f in features if f.reducer == "changes"]
    for i, f in enumerate(change_feats):
        events = _change_events(p, ent, f.column).withColumnRenamed("_chg", f"_chg{i}")
        rows = rows.unionByName(events, allowMissingColumns=True)

    w = Window.partitionBy(*ent).orderBy("_k")
    value_at_1 = {c: F.max(F.when((F.col("_k") == 1) & ~F.col("_spine"), F.col(c))).over(Window.partitionBy(*ent))
                  for c in {f.column for f in features if f.reducer == "lag"}}
    exprs = [F.sum(F.col(f"_chg{change_feats.index(f)}")).over(w.rangeBetween(2 - f.n, 0)) if f.reducer == "changes"
             else _framed(f, w, value_at_1) for f in features]
    computed = rows.select("_spine", "_q", *ent, *keep, "_k", "_in_u", *[e.alias(f"__{f.out}") for f, e in zip(features, exprs)])
    blank = (F.col("_k") == 0) | ~F.coalesce(F.col("_in_u"), F.lit(False))
    return computed.where("_spine").select(F.col("_q").alias(date), *ent, *keep,
                                           *[_apply_fill(f, F.col(f"__{f.out}"), blank).alias(f.out) for f in features])


def _entity_features(rows: pa.Table, blocks: Sequence[tuple[Sequence[str], Sequence[Feature]]], kept: Sequence[str]) -> pa.Table:
    """The ``kept`` columns of an entity's spine rows and the features of all blocks."""
    block = rows.column("_block").to_numpy()
    spine = rows.filter(pa.array(block < 0))
    anchors, _ = _numbers(spine.column("_at"), len(blocks))
    outside = ~spine.column("_in_u").fill_null(False).to_numpy()
    out = [spine.column(c) for c in kept]
    for b, (columns, features) in enumerate(blocks):
        own = rows.filter(pa.array(block == b))
        axis = _numbers(own.column("_at"), 1)[0][:, 0].astype(np.int64)
        x, known = _numbers(own.column("_x"), len(columns))
        order, at = np.argsort(axis, kind="stable"), anchors[:, b].astype(np.int64)
        out += _panel_statistics(axis[order], x[order], known[order], columns, at, outside | (at == 0), features)
    return pa.table(out, names=[*kept, *[f.out for _, features in blocks for f in features]])


def _array_features(blocks: Sequence[Block], spine: DataFrame, ent: list[str], date: str, universe: DataFrame | None, keep: Sequence[str]) -> DataFrame:
    """Spine keys, ``keep`` columns and the features of all blocks, from one shuffle by entity."""
    anchors, parts, shapes = None, None, []
    for b, block in enumerate(blocks):
        numbered, columns = block.numbered(date), sorted({f.column for f in block.features})
        at = anchor_positions(numbered.select(date), spine.select(date), block.skip, date).select(date, F.struct(F.lit(b).alias("b"), "_k").alias("_at"))
        anchors = at if anchors is None else anchors.unionByName(at)
        number = [F.col(c).cast("double") if isinstance(block.panel.schema[c].dataType, T.NumericType) else F.when(F.col(c).isNotNull(), 1.0) for c in columns]
        # Axis and anchor tables hold one row per calendar day; broadcasting them keeps panels and spine where they are.
        part = block.panel.join(F.broadcast(numbered), date).select(*ent, F.lit(b).alias("_block"), F.array("_k").alias("_at"), F.array(*number).alias("_x"))
        parts = part if parts is None else parts.unionByName(part)
        shapes.append((columns, list(block.features)))
    anchors = anchors.groupBy(date).agg(F.sort_array(F.collect_list("_at"))["_k"].alias("_at"))
    s = _mark_universe(spine.select(date, *ent, *keep).join(F.broadcast(anchors), date), universe, ent)
    rows = s.withColumn("_block", F.lit(-1)).unionByName(parts, allowMissingColumns=True)
    kept = [date, *ent, *keep]
    schema = T.StructType([T.StructField(c, rows.schema[c].dataType) for c in kept]
                          + [T.StructField(f.out, T.LongType() if _is_whole(f) else T.DoubleType()) for _, fs in shapes for f in fs])
    # The features are far larger than the rows they come from, so the tasks aren't merged by the size of these.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *ent).groupBy(*ent).applyInArrow(lambda table: _entity_features(table, shapes, kept), schema)


def point_in_time_blocks(blocks: Sequence[Block], spine: DataFrame, entity: str | Sequence[str], date: str = "date",
                         universe: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the features of several panels for every spine row.

    A panel is unique on (date, entity); ``spine`` holds (date, entity) rows (plus any
    ``keep`` columns). ``universe`` (one column, the entity key) marks
    entities outside it for ``fill``; by default every entity counts as inside.
    Returns the spine keys, ``keep`` columns and one column per feature, block after block.
    """
    ent, kept, arrays = [entity] if isinstance(entity, str) else list(entity), list(keep), []
    for block in blocks:
        framed = [f for f in block.features if _is_framed(f, block.panel.schema[f.column].dataType)]
        if framed:
            spine = _framed_features(replace(block, features=framed), spine, ent, date, universe, kept)
            kept += [f.out for f in framed]
        others = [f for f in block.features if f not in framed]
        if others:
            arrays.append(replace(block, features=others))
    out = _array_features(arrays, spine, ent, date, universe, kept) if arrays else spine
    return out.select(date, *ent, *keep, *[f.out for block in blocks for f in block.features])


def point_in_time(panel: DataFrame, spine: DataFrame, entity: str | Sequence[str],
                  features: Sequence[Feature], skip: int = 0, date: str = "date",
                  universe: DataFrame | None = None, axis: DataFrame | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Compute ``features`` of one panel for every spine row (see ``point_in_time_blocks`` and ``Block``)."""
    return point_in_time_blocks([Block(panel, features, skip, axis)], spine, entity, date, universe, keep)


def population_total(panel: DataFrame, query_dates: DataFrame, columns: Sequence[str], n: int = 1,
                     skip: int = 0, fill: float = -1.0, date: str = "date", suffix: str | None = None,
                     axis: DataFrame | None = None) -> DataFrame:
    """Sum over all entities of each column at axis position k - n + 1, per query date.

    Nulls are skipped and a position with none gives 0; ``k < n`` gives ``fill`` (no clamp).
    The per-date totals are a grouped aggregate (one row per axis date), so the final join
    against the query dates is between two tables of calendar-day size.
    """
    numbered = number_axis(axis if axis is not None else panel.select(date), date)
    anchors = anchor_positions(numbered.select(date), query_dates, skip, date).select(date, "_k")
    totals = (panel.groupBy(date).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns])
              .join(numbered, date).select((F.col("_k") + n - 1).alias("_k"), *columns))
    sfx = suffix if suffix is not None else f"_total{n}"
    out = anchors.join(totals, "_k", "left")
    return out.select(date, *[F.when(F.col("_k") < n, F.lit(fill)).otherwise(F.coalesce(F.col(c), F.lit(0.0)))
                              .alias(f"{c}{sfx}") for c in columns])


def own_history_mean(panel: DataFrame, spine: DataFrame, entity: str, column: str, n: int,
                     date: str = "date", out: str | None = None) -> DataFrame:
    """Mean of the entity's own last ``n`` panel rows strictly before each spine date.

    Rows are ranked by a running count within the entity (spine rows sort before panel
    rows of the same date, so that date is excluded); a range frame over that rank picks
    the last ``n`` rows. Other entities' dates play no part. NULL when there is nothing.
    """
    p = panel.select(date, entity, column, F.lit(1).alias("_is_panel"))
    s = spine.select(date, entity, F.lit(None).cast(panel.schema[column].dataType).alias(column),
                     F.lit(0).alias("_is_panel"))
    rows = p.unionByName(s)
    w1 = Window.partitionBy(entity).orderBy(date, "_is_panel").rowsBetween(UNBOUNDED, Window.currentRow)
    ranked = rows.withColumn("_r", F.sum("_is_panel").over(w1))
    w2 = Window.partitionBy(entity).orderBy("_r").rangeBetween(1 - n, 0)
    res = ranked.withColumn("_m", F.avg(F.when(F.col("_is_panel") == 1, F.col(column))).over(w2))
    return res.where(F.col("_is_panel") == 0).select(date, entity, F.col("_m").alias(out or f"{column}_ownmean{n}"))
