"""Panels: tables unique on (date, entity) built from unnested feed records.

Feed records carry their envelope ``date``, ``shard`` and array ``pos``; (shard, pos) is the
record order within a day. Every reducer here is a grouped aggregate, so Spark combines
map-side before the shuffle and a hot entity costs one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ORDER = ("shard", "pos")


def tracked_universe(players: DataFrame, flag: str = "playerForTestSetAndFuturePreds",
                     key: str = "playerId") -> DataFrame:
    """Entities whose tracked flag is true (NULL and false are left out), with their debut."""
    return players.where(F.col(flag) == F.lit(True)).select(key, F.col("mlbDebutDate").alias("debut"))


def restrict_to_universe(df: DataFrame, universe: DataFrame, key: str, universe_key: str | None = None) -> DataFrame:
    """Keep rows whose ``key`` is in ``universe`` (a semi join; never multiplies rows)."""
    u = universe.select(F.col(universe_key or key).alias(key)).distinct() if universe_key else universe.select(key)
    return df.join(u, key, "left_semi")


def last_record(records: DataFrame, keys: Sequence[str], values: Mapping[str, Column],
                order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Per key, the whole last record in ``order`` wins, NULL fields included."""
    packed = F.struct(*[expr.alias(name) for name, expr in values.items()])
    return (records.groupBy(*keys)
            .agg(F.max_by(packed, F.struct(*order)).alias("_rec"))
            .select(*keys, *[F.col(f"_rec.{n}").alias(n) for n in values]))


def mean_record(records: DataFrame, keys: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """Per key, each measure is the mean of its non-null values (NULL if none)."""
    return records.groupBy(*keys).agg(*[F.avg(expr).alias(name) for name, expr in values.items()])


def first_last_nonnull(records: DataFrame, keys: Sequence[str], values: Mapping[str, Column],
                       last: bool, order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Per key, each measure's first (or last) non-null value in record order."""
    ordering = F.struct(*order)
    pick = F.max_by if last else F.min_by
    return records.groupBy(*keys).agg(
        *[pick(expr, F.when(expr.isNotNull(), ordering)).alias(name) for name, expr in values.items()])


def reduce_records(records: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per key and measure with its ``total`` (0 without a value), ``highest`` and ``average``."""
    packed = [F.struct(F.lit(m).alias("measure"), F.coalesce(F.sum(m), F.lit(0.0)).alias("total"),
                       F.max(m).alias("highest"), F.avg(m).alias("average")).alias(m) for m in measures]
    return (records.groupBy(*keys).agg(*packed)
            .select(*keys, F.explode(F.array(*measures)).alias("_m")).select(*keys, "_m.*"))


def first_known(records: DataFrame, key: str, attribute: str, order: Sequence[str] = ("date", *RECORD_ORDER)) -> DataFrame:
    """One row per ``key``: its first non-null ``attribute`` in ``order``. A join on it never multiplies rows."""
    known = records.where(F.col(key).isNotNull() & F.col(attribute).isNotNull())
    return known.groupBy(key).agg(F.min_by(attribute, F.struct(*order)).alias(attribute))


def to_long(panel: DataFrame, keys: Sequence[str], measures: Sequence[str],
            measure_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Wide panel to (keys, measure, value), one row per measure; NULL values are kept."""
    return panel.unpivot(list(keys), list(measures), measure_col, value_col)


def axis_dates(panel: DataFrame, date: str = "date") -> DataFrame:
    """The panel's distinct dates (its axis). One row per calendar day at most."""
    return panel.select(date).distinct()


def densify(panel: DataFrame, universe: DataFrame, key: str, date: str = "date",
            values: Sequence[str] = ()) -> DataFrame:
    """Every axis date x every universe entity, with the panel's values where a row exists.

    The axis is gathered into one sorted array by a scalar subquery; it holds at most one
    entry per calendar day, so it is small whatever the data volume, and each universe row
    is expanded with a generator instead of a join.
    """
    dates = panel.select(F.sort_array(F.collect_set(date))).scalar()
    grid = universe.select(key).distinct().select(key, F.explode(dates).alias(date))
    p = panel.select(date, key, *values, F.lit(True).alias("present"))
    return (grid.join(p, [date, key], "left")
            .select(date, key, *values, F.coalesce(F.col("present"), F.lit(False)).alias("present")))
