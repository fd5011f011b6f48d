"""Pipeline stages that turn a feature table into scaled input vectors for a network.

Each stage is fitted once, on training rows, and saved with what it learnt: the known values of a code column, or
the bounds of each entry. A later session loads the fitted pipeline and gives new rows the same vectors.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """``inputCols`` are read, ``outputCol`` is written; ``rows`` is an SQL condition for the rows to learn from."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to read", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "column to write", TypeConverters.toString)
    rows = Param(Params._dummy(), "rows", "condition for the rows to learn from", TypeConverters.toString)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(rows="true")
        self._set(**params)

    def value_of(self, name: str):
        return self.getOrDefault(getattr(self, name))

    def _shared(self) -> dict:
        return {name: self.value_of(name) for name in ("inputCols", "outputCol", "rows")}


class Indicators(Estimator, _Stage):
    """One 0/1 entry for each value that a code column has in training rows, in rising order, column after column.

    A value that they don't have, or NULL, sets no entry.
    """

    def _fit(self, df: DataFrame) -> IndicatorsModel:
        columns = self.value_of("inputCols")
        learnt = df.where(self.value_of("rows")).agg(*[F.sort_array(F.collect_set(F.col(c).cast("double"))).alias(c) for c in columns]).first()
        return IndicatorsModel(**self._shared(), values=[v for c in columns for v in learnt[c]], sizes=[len(learnt[c]) for c in columns])


class IndicatorsModel(Model, _Stage):
    values = Param(Params._dummy(), "values", "known values of all columns in turn", TypeConverters.toListFloat)
    sizes = Param(Params._dummy(), "sizes", "number of known values of each column", TypeConverters.toListInt)

    def _transform(self, df: DataFrame) -> DataFrame:
        values, entries = iter(self.value_of("values")), []
        for column, size in zip(self.value_of("inputCols"), self.value_of("sizes")):
            entries += [F.coalesce((F.col(column) == next(values)).cast("double"), F.lit(0.0)) for _ in range(size)]
        return df.withColumn(self.value_of("outputCol"), F.array(*entries).cast("array<double>"))


class JoinedEntries(Transformer, _Stage):
    """All inputs in one array: numbers as one entry each, arrays entry by entry."""

    def _transform(self, df: DataFrame) -> DataFrame:
        kinds = dict(df.dtypes)
        as_array = lambda c: F.col(c).cast("array<double>") if kinds[c].startswith("array") else F.array(F.col(c).cast("double"))
        return df.withColumn(self.value_of("outputCol"), F.concat(*map(as_array, self.value_of("inputCols"))))


class UnitRange(Estimator, _Stage):
    """Scale each entry of an array to [0, 1] by its bounds in training rows.

    NULL counts as 0, but not for the bounds. Entries outside them are clipped. One whose bounds are equal is only
    shifted, and one without any value in training rows is 0.
    """

    def _fit(self, df: DataFrame) -> UnitRangeModel:
        entries, training = F.col(self.value_of("inputCols")[0]), df.where(self.value_of("rows"))
        size = training.agg(F.coalesce(F.max(F.size(entries)), F.lit(0))).first()[0]
        bound = lambda pick: F.array(*[F.coalesce(pick(F.get(entries, F.lit(i))), F.lit(float("nan"))) for i in range(size)]).cast("array<double>")
        low, high = training.agg(bound(F.min), bound(F.max)).first()
        return UnitRangeModel(**self._shared(), low=low, high=high)


class UnitRangeModel(Model, _Stage):
    low = Param(Params._dummy(), "low", "least value of each entry", TypeConverters.toListFloat)
    high = Param(Params._dummy(), "high", "largest value of each entry", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        numbers = lambda name: F.array(*map(F.lit, self.value_of(name))).cast("array<double>")
        bounds = F.arrays_zip(numbers("low").alias("low"), numbers("high").alias("high"))

        def scale(x: Column, b: Column) -> Column:
            width = F.when(b["high"] > b["low"], b["high"] - b["low"]).otherwise(1.0)
            scaled = (F.coalesce(x, F.lit(0.0)) - b["low"]) / width
            return F.when(F.isnan(b["low"]), 0.0).otherwise(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)))

        return df.withColumn(self.value_of("outputCol"), F.zip_with(F.col(self.value_of("inputCols")[0]), bounds, scale))
