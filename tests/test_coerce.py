"""Loose feed text reads as typed values the same way whatever its spelling."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.coerce import coerce_numeric, parse_whole_id


def test_whole_ids_by_value(spark):
    texts = ["7", "7.0", " 7 ", "+7", "7.00", "7.5", "seven", "", None, "1e3", "-3", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["id"] for r in df.select(parse_whole_id("t").alias("id")).collect()]
    assert got == [7, 7, 7, 7, 7, None, None, None, None, 1000, -3, None]


def test_ids_written_as_json_floats_survive_the_json_reader(spark):
    # Made-up feed cell: the same id as an integer, a float token and a quoted string.
    cell = json.dumps([{"playerId": 10000037}, {"playerId": 10000037.0}, {"playerId": "10000037"},
                       {"playerId": 10000037.5}])
    schema = T.ArrayType(T.StructType([T.StructField("playerId", T.StringType())]))
    df = spark.createDataFrame([(cell,)], "cell string").select(F.explode(F.from_json("cell", schema)).alias("r"))
    got = [r["id"] for r in df.select(parse_whole_id(F.col("r.playerId")).alias("id")).collect()]
    assert got == [10000037, 10000037, 10000037, None]


def test_numbers_from_loose_text(spark):
    texts = ["1.5", " 2 ", "true", "false", "-", "NaN", "null", "", None, "1e2", ".5", "3."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(coerce_numeric("t").alias("v")).collect()]
    assert got == [1.5, 2.0, 1.0, 0.0, None, None, None, None, None, 100.0, 0.5, 3.0]
