"""Label features under late and corrected deliveries: kept current, and as they could be known at the time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.coerce import coerce_numeric, yyyymmdd_to_date
from panelcast.operators.bitemporal import delivery_validity, mean_as_known
from panelcast.operators.pointintime import Feature
from panelcast.plans import panels as PP
from panelcast.plans import preset as P
from panelcast.session import run_root
from panelcast.sources.envelope import DELIVERY_KEYS, explode_feed
from panelcast.sources.refresh import StoredFeatures
from panelcast.sources.slots import SlotStore


def stored_label_means(spark: SparkSession, root: str, path: str, windows=(7, 30, 150, 1500), skip: int = 10) -> StoredFeatures:
    """The trailing label means as a stored table under ``path``, which deliveries can refresh."""
    universe = PP.universe(spark, root).select("playerId")
    slots = SlotStore(spark, f"{path}/labels", P.LABEL_FEED, ["playerId", *P.TARGETS])
    panel = lambda records: PP.label_panel_from_records(PP.tracked_records(records, universe))
    features = [Feature(t, "mean", n, 0.0) for t in P.TARGETS for n in windows]
    return StoredFeatures(path, slots, panel, "playerId", features, skip, universe)


def refresh_stored_features(spark: SparkSession, root: str, since: str = "2023-07-01") -> DataFrame:
    """What the deliveries sent from ``since`` on change in the trailing label means stored before.

    The table is built from the earlier deliveries and then refreshed, which rewrites only dates with changed rows.
    """
    deliveries = PP.envelope(spark, root).select(*DELIVERY_KEYS, P.LABEL_FEED)
    late = F.col("sent_at") >= F.lit(since).cast("timestamp_ntz")
    table = stored_label_means(spark, root, f"{run_root(spark)}/label-means-{uuid.uuid4().hex[:8]}")
    table.build(deliveries.where(~late))
    return table.refresh(deliveries.where(late)).select("date", "playerId", "change", *table.names)


def as_delivered_features(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Mean of each label over a player's last ``n`` label dates, from only what had been delivered by each date.

    A model trained on these meets the gaps and errors that it will meet when it is used.
    """
    deliveries = PP.envelope(spark, root).select(*DELIVERY_KEYS, P.LABEL_FEED)
    validity = delivery_validity(deliveries.select("delivery_id", yyyymmdd_to_date("date").alias("date"), "shard", "sent_at"))
    records = PP.tracked_records(explode_feed(deliveries, P.LABEL_FEED, ["playerId", *P.TARGETS]), PP.universe(spark, root).select("playerId"))
    records = records.join(validity, "delivery_id").select(
        "date", "playerId", "shard", "pos", "valid_from", "valid_to", *[coerce_numeric(t).alias(t) for t in P.TARGETS])
    return mean_as_known(records, PP.engagement_label_panel(spark, root), "playerId", P.TARGETS, n)
