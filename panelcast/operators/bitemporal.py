"""Panels as they stood on each date, from every delivery and not only the current ones.

A delivery's content holds from the day it arrives until the next delivery of the same (date, shard) arrives. Each
record thus has two times: the date it is about, and the days on which it was what one knew. A feature of day q
reads what held at the end of q, so old content may count for one q and its correction for a later one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delivery_validity(deliveries: DataFrame) -> DataFrame:
    """``delivery_id``, ``valid_from`` and ``valid_to`` of each delivery that was current at the end of some day.

    ``deliveries`` has ``delivery_id``, ``date`` (DATE), ``shard`` and ``sent_at``. The last day isn't included; it
    is null while no other delivery has arrived. Nothing is valid before the date that it is about.
    """
    arrived = F.to_date("sent_at")
    order = Window.partitionBy("date", "shard").orderBy("sent_at", "delivery_id")
    spans = deliveries.select("delivery_id", F.greatest(arrived, "date").alias("valid_from"), F.lead(arrived).over(order).alias("valid_to"))
    return spans.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def holds_on(day: Column, span: Column) -> Column:
    """Whether ``day`` lies within a span's ``valid_from`` and ``valid_to``."""
    return (span["valid_from"] <= day) & (span["valid_to"].isNull() | (day < span["valid_to"]))


def days_that_see(records: DataFrame, days: DataFrame, n: int) -> DataFrame:
    """For each ``date`` of the records: the ``days`` whose last ``n`` known dates include it, as an array.

    A date is known on a day if any record about it held then. Everything here has one row for each calendar day.
    """
    span = F.struct("valid_from", "valid_to")
    axis = records.groupBy("date").agg(F.collect_set(span).alias("spans"))
    latest_first = axis.select(F.sort_array(F.collect_list(F.struct("date", "spans")), asc=False)).scalar()
    day = F.col("_day")
    known = F.filter("axis", lambda a: (a["date"] <= day) & F.exists(a["spans"], lambda s: holds_on(day, s)))
    seen = days.select(F.col("date").alias("_day")).distinct().withColumn("axis", latest_first).select("_day", F.explode(F.slice(known, 1, n)).alias("a"))
    return seen.groupBy(F.col("a.date").alias("date")).agg(F.collect_list("_day").alias("seen_on"))


def mean_as_known(records: DataFrame, spine: DataFrame, entity: str, columns: Sequence[str], n: int,
                  order: Sequence[str] = ("shard", "pos")) -> DataFrame:
    """For each (date, entity) of ``spine``: the mean of each column's non-null values over the last ``n`` dates, as
    known at the end of that date; NULL if there are none. Columns are named ``{column}_mean{n}``.

    ``records`` has ``date``, the entity, ``columns``, ``order``, ``valid_from`` and ``valid_to``. Of several records of
    an entity that held for a date at once, the last in ``order`` counts. Records are shuffled once, by entity;
    the values that a day's window holds are then dealt to it in place.
    """
    version = F.struct(*order, "valid_from", "valid_to", *columns)
    by_date = records.repartition(entity).groupBy(entity, "date").agg(F.collect_list(version).alias("versions"))
    current = lambda day: F.array_max(F.filter("versions", lambda v: holds_on(day, v)))
    dealt = by_date.join(F.broadcast(days_that_see(records, spine, n)), "date").select(
        entity, F.explode(F.transform("seen_on", lambda day: F.struct(day.alias("date"), current(day).alias("v")))).alias("s"))
    means = dealt.groupBy(entity, F.col("s.date").alias("date")).agg(*[F.avg(f"s.v.{c}").alias(f"{c}_mean{n}") for c in columns])
    return spine.select("date", entity).join(means, ["date", entity], "left")
