"""A stored feature table that follows late and corrected deliveries without being built anew.

Trailing windows reach forward: a record that changes for one date changes the features of its entity on all later
dates whose window holds it, and a date that is new to the axis moves the windows of every entity for a while.
``StoredFeatures`` works out which rows these are, computes only them, and rewrites only the dates on which a value
really changed.

Each refresh first notes what the labels of its dates were. If it is interrupted, the next one finishes it from
that note, so the table always catches up. One refresh of a table runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.coerce import yyyymmdd_to_date
from panelcast.operators.pointintime import Feature, anchor_positions, point_in_time
from panelcast.sources.slots import SlotStore
from panelcast.sources.tables import write_table

# Reducers whose value depends only on the values in the window, not on their positions.
WINDOWED = {"mean", "sum", "count", "min", "max", "var", "median", "quantile"}


def differs(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    """Whether two numbers differ: only one is NULL, or they are more than ``tolerance`` of the larger apart."""
    apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


class StoredFeatures:
    """Trailing features of the panel that ``panel_of`` makes from the records of ``slots``, stored by date under ``path``.

    There is one feature row for each panel row. ``universe`` lists the entities (see ``point_in_time``).
    """

    def __init__(self, path: str, slots: SlotStore, panel_of: Callable[[DataFrame], DataFrame], entity: str,
                 features: Sequence[Feature], skip: int, universe: DataFrame):
        if other := {f.reducer for f in features} - WINDOWED:
            raise ValueError(f"can't be refreshed: {sorted(other)}")
        self.spark, self.path, self.slots, self.panel_of = slots.spark, path, slots, panel_of
        self.entity, self.features, self.skip, self.universe = entity, list(features), skip, universe
        self.key, self.names = ["date", entity], [f.out for f in features]

    def panel(self) -> DataFrame:
        return self.panel_of(self.slots.records())

    def table(self) -> DataFrame:
        """The stored features. A date that lost all its rows keeps one without an entity, which is left out here."""
        return self.spark.read.parquet(f"{self.path}/features").where(F.col(self.entity).isNotNull()).select(*self.key, *self.names)

    def _compute(self, panel: DataFrame, rows: DataFrame, axis: DataFrame) -> DataFrame:
        return point_in_time(panel, rows, self.entity, self.features, self.skip, universe=self.universe, axis=axis).select(*self.key, *self.names)

    def build(self, deliveries: DataFrame) -> None:
        """Start the table from these deliveries."""
        self.slots.upsert(deliveries, rebuild=True)
        panel = self.panel()
        write_table(self._compute(panel, panel.select(*self.key), panel.select("date")), f"{self.path}/features", ["date"], cluster_by=[self.entity])
        panel.limit(0).withColumn("is_axis", F.lit(None).cast("boolean")).write.mode("overwrite").parquet(f"{self.path}/noted/step=0")
        self._finish(0)

    # The journal: folder ``noted`` holds a refresh's dates and labels as they were, ``finished`` the refreshes that ended.

    def _finish(self, step: int) -> None:
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.path}/finished/step={step}")

    def _last_step(self, folder: str) -> int:
        return self.spark.read.parquet(f"{self.path}/{folder}").agg(F.max("step")).first()[0]

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Fold deliveries in; returns the rows that changed, with ``change`` ('new', 'gone' or 'changed') and new values.

        The order and batching of deliveries don't matter, and one that comes twice changes nothing.
        """
        step = self._last_step("finished") + 1
        if self._last_step("noted") == step:  # interrupted
            self._propagate(step)
            step += 1
        dates = deliveries.select(yyyymmdd_to_date("date").alias("date")).distinct()
        before = self.panel().join(dates, "date", "left_semi").withColumn("is_axis", F.lit(False))
        axis = self.table().select("date").distinct().withColumn("is_axis", F.lit(True))
        touched = dates.withColumn("is_axis", F.lit(None).cast("boolean"))
        note = before.unionByName(axis, allowMissingColumns=True).unionByName(touched, allowMissingColumns=True)
        note.write.mode("overwrite").parquet(f"{self.path}/noted/step={step}")
        self.slots.upsert(deliveries)
        return self._propagate(step)

    def _starts(self, axis: DataFrame, days: DataFrame, name: str) -> DataFrame:
        """For each day, the first date of each window length, as an array; the longest window comes first."""
        dates = axis.select(F.sort_array(F.collect_set("date"))).scalar()
        first = lambda n: F.when(F.col("_k") > 0, F.get(dates, F.greatest(F.col("_k") - n, F.lit(0))))
        lengths = sorted({f.n for f in self.features}, reverse=True)
        return anchor_positions(axis, days, self.skip).select("date", F.array(*[first(n) for n in lengths]).alias(name))

    def _propagate(self, step: int) -> DataFrame:
        entity, key = self.entity, self.key
        note = self.spark.read.parquet(f"{self.path}/noted/step={step}")
        old_axis = note.where("is_axis").select("date")
        touched = note.where("is_axis is null").select("date")
        panel = self.panel()
        values = [c for c in panel.columns if c not in key]

        # 1. Which panel rows differ from what they were.
        was = note.where("not is_axis").select(*key, F.struct(*values).alias("was"))
        now = panel.join(touched, "date", "left_semi").select(*key, F.struct(*values).alias("now"))
        differing = was.join(now, key, "full").where(~F.col("was").eqNullSafe(F.col("now"))).select(
            *key, F.col("was").isNull().alias("appeared"), F.col("now").isNull().alias("vanished")).checkpoint()

        # 2. Which days' windows begin elsewhere, now that the axis has other dates. These tables have a row for each day.
        axis = panel.select("date").distinct().checkpoint()
        days = self._starts(old_axis, axis, "old").join(self._starts(axis, axis, "new"), "date").select(
            "date", (~F.col("old").eqNullSafe(F.col("new"))).alias("moved"), F.least(F.col("old")[0], F.col("new")[0]).alias("reach"))

        # 3. Which feature rows can have changed: on such days all, elsewhere those of entities with a change in reach.
        changed = differing.groupBy(entity).agg(F.min("date").alias("first"), F.max("date").alias("last"))
        appeared = differing.where("appeared").select(*key, "appeared")
        rows = (panel.select(*key).join(F.broadcast(days), "date").join(changed, entity, "left").join(appeared, key, "left")
                .where(F.col("moved") | F.col("appeared") | (F.date_add("first", self.skip) <= F.col("date")) & (F.col("last") >= F.col("reach")))
                .select(*key).checkpoint())
        history = panel.join(rows.select(entity).distinct(), entity, "left_semi")
        computed = self._compute(history, rows, axis)

        # 4. Which really did.
        stored = self.table().select(*key, F.struct(*self.names).alias("old"))
        compared = computed.join(stored, key, "left")
        unlike = reduce(lambda a, b: a | b, [differs(F.col(c), F.col("old")[c]) for c in self.names])
        renewed = compared.where(F.col("old").isNull() | unlike).select(
            *key, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"), *self.names)
        gone = stored.join(differing.where("vanished").select(*key), key, "left_semi").select(*key, F.lit("gone").alias("change"))
        changes = renewed.unionByName(gone, allowMissingColumns=True).checkpoint()

        # 5. Rewrite the dates that hold such rows. The new content is complete before it replaces the old.
        dates = changes.select("date").distinct()
        kept = self.table().join(dates, "date", "left_semi").join(changes.select(*key), key, "left_anti")
        content = kept.unionByName(changes.where("change != 'gone'").drop("change")).unionByName(dates, allowMissingColumns=True).checkpoint()
        write_table(content, f"{self.path}/features", ["date"], cluster_by=[entity])
        self._finish(step)
        return changes
