"""Feed text as written, and per-day and per-player summaries, on small cells made up for the tests."""

from pyspark.sql import functions as F

from panelcast.operators.panels import first_known, reduce_records
from panelcast.functions.coerce import coerce_numeric
from panelcast.sources.envelope import cell_status, explode_feed, numbers_as_text, record_array, without_quotes


def test_numbers_keep_their_spelling(spark):
    cell = '[{"a": 10000003.0, "b":0.000922}, {"a":"7", "b": null},{"a":-1e5,"b":true, "c": "x: 5, \\"y\\": 6, 7"}]'
    row = spark.createDataFrame([(cell,)], "c string").select(record_array(numbers_as_text(F.col("c")), ["a", "b", "c"]).alias("r")).first()
    assert [tuple(r) for r in row.r] == [("10000003.0", "0.000922", None), ("7", None, None), ("-1e5", "true", 'x: 5, "y": 6, 7')]


def test_white_space_around_a_cell(spark):
    cells = ["\n[{\"a\": 1}]\t\n", "\t\n ", "[\n]", "[{\"a\": 1}", "\r\nnan"]
    status, n = cell_status(F.col("c"))
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", status.alias("s"), n.alias("n"), F.size(record_array(F.col("c"), ["a"])).alias("k")).collect()
    assert [(r.s, r.n) for r in rows] == [("ok", 1), ("empty", 0), ("empty", 0), ("malformed", 0), ("empty", 0)] and rows[0].k == 1


def test_daily_reduction_skips_nulls(spark):
    rows = spark.createDataFrame([(1, 2.0, None), (1, 4.0, None), (1, None, None), (2, -1.0, 3.0)], "k int, a double, b double")
    got = {(r.k, r.measure): (r.total, r.highest, r.average) for r in reduce_records(rows, ["k"], ["a", "b"]).collect()}
    assert got == {(1, "a"): (6.0, 4.0, 3.0), (1, "b"): (0.0, None, None), (2, "a"): (-1.0, -1.0, -1.0), (2, "b"): (3.0, 3.0, 3.0)}


def test_first_known_attribute_gives_one_row_a_key(spark):
    rows = spark.createDataFrame([(1, 2, 0, 0, 5.0), (1, 1, 1, 0, 6.0), (1, 1, 0, 3, 7.0), (1, 1, 0, 1, None), (1, 1, 0, 3, 7.0), (2, 1, 0, 0, None)],
                                 "k int, date int, shard int, pos int, team double")
    assert [tuple(r) for r in first_known(rows, "k", "team").collect()] == [(1, 7.0)]


def test_a_cell_is_one_whole_array(spark):
    cells = ['[{"a":1}] x]', '[{"a":1}],[{"a":2}]', '[{"a":1}],"x":[2]', '[{"a":1}]] [[2]', '[{"a":1}]]}{[2]', '{"a":1}', '[{"a":1},5]', '[{"a":1},null]', '[{"a":[{"b":"]"}]}]']
    status, n = cell_status(F.col("c"))
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(status.alias("s"), n.alias("n"), record_array(F.col("c"), ["a"]).alias("r")).collect()
    assert [r.s for r in rows] == ["malformed"] * 8 + ["ok"]
    assert [r.r is None for r in rows] == [True] * 6 + [False] * 3
    assert [tuple(x) if x else x for x in rows[6].r] == [("1",), None]


def test_the_string_true_is_no_number(spark):
    cell = '[{"a": true, "b": "true"}, {"a":"false","b":false}, {"a": "not \\"x\\": \\"true\\",", "b": " true"}]'
    row = spark.createDataFrame([(cell,)], "c string").select(record_array(F.col("c"), ["a", "b"]).alias("r")).first()
    assert [tuple(x) for x in row.r] == [("true", '"true"'), ('"false"', "false"), ('not "x": "true",', " true")]
    values = spark.createDataFrame(row.r, "a string, b string")
    assert [tuple(x) for x in values.select(coerce_numeric("a"), coerce_numeric("b")).collect()] == [(1.0, None), (None, 0.0), (None, None)]
    assert values.select(without_quotes(F.col("b"))).first()[0] == "true"


def test_a_lone_row_group_is_parsed_by_many_tasks(spark):
    env = spark.range(400).select(F.col("id").alias("delivery_id"), F.lit(20240101).alias("date"), F.lit(0).alias("shard"), F.lit('[{"a": 1}, {"a": 2}]').alias("feed"))
    tasks = explode_feed(env.coalesce(1), "feed", ["a"]).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and sum(r["count"] for r in tasks) == 800
