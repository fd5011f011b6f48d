"""Encoders learned from data: frequency codes, ordinal codes, one-hot vectors, min-max scaling.

Each encoder first reduces the data to a vocabulary or bounds table with a grouped aggregate
(one row per distinct value or per measure), then applies it with a join or expression. The
vocabulary is the only thing ranked in a single partition, and it holds distinct values,
not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency_codes(df: DataFrame, col: str, min_count: int) -> DataFrame:
    """Codes 1..K by falling frequency for values seen at least ``min_count`` times.

    Ties go to the value in byte order; rarer values share K+1. Returns (value, n, code).
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).cast("binary"))
    ranked = counts.withColumn("_r", F.row_number().over(w))
    frequent = F.col("n") >= min_count
    k = F.sum(F.when(frequent, 1).otherwise(0)).over(Window.partitionBy(F.lit(1)))
    return ranked.select(col, "n", F.when(frequent, F.col("_r")).otherwise(k + 1).cast("int").alias("code"))


def ordinal_vocabulary(df: DataFrame, col: str, null_as: str | None = "nan") -> DataFrame:
    """0-based codes of the distinct values of ``col`` in byte order; NULL reads as ``null_as``."""
    val = F.coalesce(F.col(col), F.lit(null_as)) if null_as is not None else F.col(col)
    vocab = df.select(val.alias("_value")).where(F.col("_value").isNotNull()).distinct()
    return vocab.select("_value", (F.row_number().over(Window.orderBy(F.col("_value").cast("binary"))) - 1)
                        .cast("int").alias("_code"))


def ordinal_encode(df: DataFrame, col: str, vocabulary: DataFrame, out: str,
                   null_as: str | None = "nan", unseen: int = -1) -> DataFrame:
    """Apply an ordinal vocabulary; unseen values get ``unseen``."""
    val = F.coalesce(F.col(col), F.lit(null_as)) if null_as is not None else F.col(col)
    joined = df.withColumn("_value", val).join(F.broadcast(vocabulary), "_value", "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(unseen))).drop("_value", "_code")


def one_hot_encode(df: DataFrame, col: str, vocabulary: DataFrame, out: str) -> DataFrame:
    """Indicator array over the vocabulary in code order; unseen or NULL values are all zeros.

    The vocabulary (distinct category values) is folded into one sorted array by a scalar
    subquery; each row looks up its position there, so no per-row join is needed.
    """
    values = vocabulary.select(F.transform(F.array_sort(F.collect_list(F.struct("_code", "_value"))),
                                           lambda s: s["_value"])).scalar()
    staged = df.withColumn("_pos", F.coalesce(F.array_position(values, F.col(col)), F.lit(0)))
    staged = staged.withColumn("_size", F.size(values))
    vec = F.when(F.col("_size") == 0, F.array().cast("array<int>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.col("_size")), lambda i: F.when(i == F.col("_pos"), 1).otherwise(0)))
    return staged.withColumn(out, vec).drop("_pos", "_size")


def minmax_bounds(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One-row table of min and max per measure over non-null values."""
    return df.agg(*[a for m in measures for a in (F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max"))])


def minmax_scale(df: DataFrame, measures: Sequence[str], bounds: DataFrame, impute: float | None = 0.0,
                 clip: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """(x - min) / (max - min) clipped to ``clip``; a zero range divides by 1.

    ``impute`` replaces NULL before scaling (after the bounds were learned). ``bounds`` is
    the one-row table of :func:`minmax_bounds`; it is read as a scalar subquery.
    """
    b = bounds.select(F.struct(*bounds.columns)).scalar()
    lo, hi = clip
    cols = []
    for m in measures:
        x = F.coalesce(F.col(m), F.lit(impute)) if impute is not None else F.col(m)
        mn, mx = b[f"{m}__min"], b[f"{m}__max"]
        rng = F.when(mx == mn, F.lit(1.0)).otherwise(mx - mn)
        scaled = (x - mn) / rng
        clipped = (F.when(scaled.isNull(), scaled).when(scaled < lo, F.lit(lo))
                   .when(scaled > hi, F.lit(hi)).otherwise(scaled))
        cols.append(clipped.alias(m))
    others = [c for c in df.columns if c not in measures]
    return df.select(*others, *cols)


def dense_index(df: DataFrame, order: Sequence[str], out: str = "idx") -> DataFrame:
    """Dense 0-based position of every row in ``order``, computed without a single-task sort.

    Rows are range-partitioned and sorted by ``order`` and checkpointed so that partition
    ids are stable; each row's position is its rank within its partition plus the number of
    rows in earlier partitions (a table with one row per partition).
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))
