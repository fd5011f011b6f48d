"""Reading input tables and storing derived tables.

Tables are Parquet. Reads go through ``spark.read.parquet`` so that Catalyst pushes filters
and column pruning into the scan; writes replace whole date partitions when a table is
partitioned by date.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import run_root, table_path


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
               fmt: str = "parquet", schema=None, options: dict | None = None) -> DataFrame:
    """Load table ``name`` from folder ``root``.

    Parquet is the default. CSV and JSON take an explicit ``schema``; inference is a full
    extra pass over the data and is not used. A CSV whose cells hold JSON needs
    ``escape='"'`` so that doubled quotes inside a cell are read back.
    """
    if fmt == "parquet":
        df = spark.read.parquet(table_path(root, name))
    else:
        reader = spark.read.format(fmt).options(**(options or {}))
        if fmt == "csv":
            reader = reader.option("header", "true").option("escape", '"').option("multiLine", "true")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(f"{root}/{name}.{fmt}")
    return df.select(*columns) if columns else df


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table at ``path``. Its folders, one for each date, are listed by as many tasks as a shuffle has, not by
    a task for each folder."""
    with session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.conf.get("spark.sql.shuffle.partitions")):
        return spark.read.parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there. One that can't be read is an error."""
    try:
        return read_stored(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """Queries run in here see ``key`` set to ``value``; None leaves it as it is."""
    before = spark.conf.get(key)
    spark.conf.set(key, before if value is None else value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite", cluster_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path``.

    With ``partition_by`` (one folder per value), an overwrite replaces only the partitions
    present in ``df``; the others stay as they are. Rows are rebalanced on the folder columns before the
    write into the session's shuffle width: rows are hashed by folder value, so one task
    writes whole dates, and adaptive execution splits an oversized partition (a busy date)
    into advisory-size pieces written by several tasks. Small partitions aren't merged: making a
    folder's file costs more than its rows, so many tasks share the folders. Within a file rows
    are sorted by ``cluster_by`` after the folder columns.
    """
    if partition_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.hint("rebalance", n, *partition_by)
        if cluster_by:
            df = df.sortWithinPartitions(*partition_by, *cluster_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    with session_setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false" if partition_by else None):
        writer.save(path)


_MATERIALIZED: dict[tuple[int, str], DataFrame] = {}


def fingerprint(*parts) -> str:
    """Short stable hash of the parameters that define a derived table."""
    blob = json.dumps(parts, sort_keys=True, default=str).encode()
    return hashlib.sha1(blob).hexdigest()[:12]


def input_state(spark: SparkSession, root: str) -> list:
    """What tells the panels' input files under ``root`` from other ones: paths, sizes and times of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).where(
        F.col("path").rlike(r"/(envelope|game_events|players|teams|seasons)\.\w+(/[^/]*)*$"))
    state = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return [root, *map(str, files.agg(F.count("path"), state).first())]


def materialize(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame],
                sort_by: Sequence[str] | None = None, partition_by: Sequence[str] | None = None,
                cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write the table that ``build`` returns once per run and read it back afterwards.

    The table lands under the run's own folder in the shared checkpoint root. Reading it back
    cuts the lineage, so later steps start from a short plan and a lost executor costs a
    re-read instead of a recomputation from the raw feeds.

    Stored panels take ``partition_by=["date"]`` (one folder per date, so that date filters
    prune folders and an upsert replaces whole dates). Derived tables that nothing updates
    by date use ``sort_by`` instead: rows are sorted within each file, so the Parquet min/max
    statistics of each row group still let a date filter skip what it does not need, without
    a folder and a file per date.
    """
    memo_key = (id(spark.sparkContext), f"{name}/{key}")
    stored = _MATERIALIZED.get(memo_key)
    if stored is None:
        path = f"{run_root(spark)}/{name}-{key}"
        df = build()
        if sort_by and not partition_by:
            df = df.sortWithinPartitions(*sort_by)
        write_table(df, path, partition_by=partition_by, cluster_by=cluster_by)
        stored = read_stored(spark, path)
        _MATERIALIZED[memo_key] = stored
    return stored
