"""The daily delivery envelope: which delivery is current, cell screening and unnesting.

An envelope row is one delivered day-file shard: ``delivery_id``, ``date`` (yyyyMMdd),
``shard``, ``sent_at`` and one STRING cell per feed holding a JSON array of records. A
(date, shard) may be delivered several times (late copies, corrected resends); the delivery
with the latest ``sent_at`` (ties: higher ``delivery_id``) is current.

Winners are found on the four narrow columns, and the envelope is filtered against them with a
semi join that adaptive execution turns into a broadcast once the winner table's size is known. Only
the cells of the feed that is read are then dealt over all tasks, because parsing them is the costly part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.coerce import yyyymmdd_to_date

# Cell texts that mean "no data" rather than a broken payload.
EMPTY_MARKERS = ["nan", "NaN", "null", "<NA>"]

DELIVERY_KEYS = ["delivery_id", "date", "shard", "sent_at"]


def winning_deliveries(envelope: DataFrame) -> DataFrame:
    """One row per (date, shard): the current delivery and how often the slot was sent.

    A grouped aggregate with ``max_by`` combines map-side, so a slot that was resent many
    times still costs one row per partition in the shuffle.
    """
    return (envelope.select(*DELIVERY_KEYS)
            .groupBy("date", "shard")
            .agg(F.max_by("delivery_id", F.struct("sent_at", "delivery_id")).alias("delivery_id"),
                 F.max("sent_at").alias("sent_at"),
                 F.count(F.lit(1)).cast("int").alias("n_deliveries"),
                 F.min("sent_at").alias("first_sent_at"))
            .select(yyyymmdd_to_date("date").alias("date"), "shard", "delivery_id",
                    F.col("sent_at").cast("timestamp").alias("sent_at"), "n_deliveries",
                    F.col("first_sent_at").cast("timestamp").alias("first_sent_at")))


def first_deliveries(envelope: DataFrame) -> DataFrame:
    """One row per (date, shard): the earliest delivery (ties: lower ``delivery_id``)."""
    return (envelope.select(*DELIVERY_KEYS)
            .groupBy("date", "shard")
            .agg(F.min_by("delivery_id", F.struct("sent_at", "delivery_id")).alias("delivery_id")))


def current_envelope(envelope: DataFrame, columns: Sequence[str], latest: bool = True) -> DataFrame:
    """The envelope rows of current deliveries, restricted to ``columns`` plus the keys."""
    winners = (winning_deliveries(envelope) if latest else first_deliveries(envelope)).select("delivery_id")
    cols = ["delivery_id", "date", "shard"] + [c for c in columns if c not in ("delivery_id", "date", "shard")]
    return envelope.select(*cols).join(winners, "delivery_id", "left_semi")


def spread(deliveries: DataFrame) -> DataFrame:
    """The same rows, dealt evenly over the session's shuffle width.

    Cells compress so well that a row group can hold a whole envelope, and one task reads a row group.
    """
    return deliveries.repartition(int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "delivery_id")


def bare(text: Column) -> Column:
    """``text`` without the white space that JSON allows around a value."""
    return F.trim(text, F.lit(" \t\r\n"))


def numbers_as_text(cell: Column) -> Column:
    """Put the numbers of a cell's fields in quotes, so that parsing keeps them as they are written."""
    return F.regexp_replace(cell, r'("(?:[^"\\]|\\.)*"\s*:\s*)(-?\d[\d.eE+-]*)(?=\s*[,}])', '$1"$2"')


def quoted_booleans_apart(cell: Column) -> Column:
    """Give the strings "true" and "false" a second pair of quotes, so that they can be told from the booleans."""
    marked = F.regexp_replace(cell, r'("(?:[^"\\]|\\.)*"\s*:\s*)"(true|false)"(?=\s*[,}])', r'$1"\\"$2\\""')
    return F.when(cell.contains('"true"') | cell.contains('"false"'), marked).otherwise(cell)


def without_quotes(text: Column) -> Column:
    """The plain text of a field, also where ``quoted_booleans_apart`` marked it."""
    return F.when(text.isin('"true"', '"false"'), F.trim(text, F.lit('"'))).otherwise(text)


def parse_array(cell: Column, element: T.DataType) -> Column:
    """The elements of a cell, or NULL unless the whole cell is one JSON array.

    Spark's JSON reader stops at the end of the first value and ignores what follows. So the cell is parsed inside an
    object with a field behind it: that field is only read, and the cell is only one value, if nothing follows.
    """
    framed = F.concat(F.lit('{"cell":['), cell, F.lit('],"end":1}'))
    shape = T.StructType([T.StructField("cell", T.ArrayType(T.ArrayType(element))), T.StructField("end", T.IntegerType())])
    whole = lambda p: F.when((p["end"] == 1) & (F.size(p["cell"]) == 1), p["cell"][0])
    return F.when(bare(cell).startswith("[") & bare(cell).endswith("]"), F.transform(F.array(F.from_json(framed, shape)), whole)[0])


def cell_status(cell: Column) -> tuple[Column, Column]:
    """Classify a feed cell as ``ok``, ``empty`` or ``malformed``; also return its record count.

    Empty: NULL, blank, one of the empty markers, or an array with no elements. Malformed:
    anything else that is not a complete JSON array of objects.
    """
    trimmed = bare(cell)
    texts = parse_array(cell, T.StringType())
    is_array = texts.isNotNull()
    objects_only = F.forall(texts, lambda e: e.isNotNull() & bare(e).startswith("{"))
    status = (F.when(cell.isNull() | (trimmed == "") | trimmed.isin(*EMPTY_MARKERS), F.lit("empty"))
              .when(is_array & (F.size(texts) == 0), F.lit("empty"))
              .when(is_array & objects_only, F.lit("ok"))
              .otherwise(F.lit("malformed")))
    n_records = F.when(status == "ok", F.size(texts)).otherwise(F.lit(0)).cast("int")
    return status, n_records


def screen_cells(envelope: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """One row per delivery and feed with the cell's status, record count and raw text."""
    stacked = envelope.select(
        "delivery_id", "date", "shard",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feed"), F.col(f).alias("raw")) for f in feeds])).alias("c"))
    status, n_records = cell_status(F.col("c.raw"))
    return stacked.select("delivery_id", F.col("c.feed").alias("feed"),
                          yyyymmdd_to_date("date").alias("date"), "shard",
                          status.alias("status"), n_records.alias("n_records"),
                          F.col("c.raw").alias("raw"))


def record_array(cell: Column, fields: Sequence[str], as_map: bool = False) -> Column:
    """Parse a feed cell into an array of records with every field as STRING.

    Strings lose their quotes, but for "true" and "false" (see ``without_quotes``), and JSON null is NULL. Numbers keep their value; to keep their spelling too
    (``10000003.0``), pass the cell through ``numbers_as_text``. A cell that is not a complete JSON array yields NULL. Elements that are
    not objects become NULL but keep their position. With ``as_map`` each record is a
    ``map<string,string>`` so that an absent field can be told from a JSON null.
    """
    rec_type = (T.MapType(T.StringType(), T.StringType()) if as_map else
                T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    cell = quoted_booleans_apart(cell)
    per_element = F.transform(
        parse_array(cell, T.StringType()), lambda e: F.when(bare(e).startswith("{"), F.from_json(e, rec_type)))
    # The whole-array parse is the fast path; arrays holding non-objects fall back to a
    # per-element parse, evaluated only when the fast path gives NULL.
    return F.coalesce(parse_array(cell, rec_type), per_element)


def explode_feed(deliveries: DataFrame, feed: str, fields: Sequence[str], as_map: bool = False) -> DataFrame:
    """One row per record of ``feed``: delivery keys, DATE, 0-based ``pos`` and the fields.

    Row order within a day is (shard, pos); downstream reducers that depend on order use
    these two columns explicitly, never the physical row order. Elements that are not objects have
    no row; with ``as_map`` they have one whose ``rec`` is NULL.
    """
    recs = spread(deliveries.select("delivery_id", "date", "shard", feed)).select(
        "delivery_id", yyyymmdd_to_date("date").alias("date"), "shard",
        F.posexplode(record_array(F.col(feed), fields, as_map)).alias("pos", "rec"))
    if as_map:
        return recs.select("delivery_id", "date", "shard", F.col("pos").cast("int").alias("pos"), "rec")
    return recs.where(F.col("rec").isNotNull()).select("delivery_id", "date", "shard", F.col("pos").cast("int").alias("pos"),
                       *[F.col(f"rec.{f}").alias(f) for f in fields])
