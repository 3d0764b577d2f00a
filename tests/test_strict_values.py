"""Texts that hold more than one JSON value, and arithmetic at the edges. All rows are made up."""

from pyspark.sql import functions as F

from lakeshift.functions.json_text import one_json_value
from lakeshift.operators.evaluation import parse_judge_response
from lakeshift.operators.flights import carrier_delay_report
from lakeshift.operators.quality import table_checksum


def test_one_json_value(spark):
    texts = {'{"a": 1}': True, ' [1, 2] \n': True, '{"a": 1} words': False, '{"a": 1} {"b": 2}': False, '{"a": 1}]': False,
             '{"a": 1}, {"b": 2}': False, '{"a": 1}}': False, "": False, '{"a"': False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", one_json_value(F.col("text")).isNotNull().alias("one"))
    assert {r.text: r.one for r in rows.collect()} == texts


def test_judge_reply_with_more_text_does_not_parse(spark):
    rows = spark.createDataFrame([('{"score": 5}',), ('{"score": 5} trailing words',), ('{"score": 5}{"score": 6}',)], "reply string")
    assert [r[0].parsed for r in rows.select(parse_judge_response(F.col("reply"))).collect()] == [True, False, False]


def test_mean_delay_is_rounded_once(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    columns = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in flights.schema}
    values = spark.createDataFrame([("AA", "0.0049999996"), ("BB", "-0.005"), ("CC", "1"), ("CC", "1.01")], "code string, delay string")
    rows = values.select(*[{"UniqueCarrier": F.col("code").alias(n), "ArrDelay": F.col("delay").alias(n), "Year": F.lit(2020).alias(n),
                            "FlightNum": F.lit(1).alias(n), "ArrTime": F.lit("900").alias(n)}.get(n, c) for n, c in columns.items()])
    carriers = spark.createDataFrame([("AA", "a"), ("BB", "b"), ("CC", "c")], "Code string, Description string")
    found = {r.Description: r.avg_arrival_delay for r in carrier_delay_report(rows, carriers).collect()}
    assert found == {"a": 0.0, "b": -0.01, "c": 1.01}


def test_single_extreme_values_give_a_result(spark, sf001):
    from lakeshift.functions.numbers import mean_half_up, safe_div
    edge = spark.sql("SELECT -9223372036854775808L AS a, -1L AS b").select(safe_div("a", "b"), safe_div("b", "a")).first()
    assert tuple(edge) == (None, 0)
    sums = [("1000000000000000000", 1), ("0.005", 1), ("-0.005", 1), ("0.014999999999999999", 3), ("12345678901234567890.5", 7), ("1", 0)]
    rows = spark.createDataFrame(sums, "s string, k long").select(mean_half_up(F.col("s").cast("decimal(38,18)"), "k"))
    assert [r[0] for r in rows.collect()] == [1e18, 0.01, -0.01, 0.0, 1763668414462081127.21, None]


def test_checksum_ignores_session_json_setting(spark):
    rows = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    before = table_checksum(rows).first()[0]
    spark.conf.set("spark.sql.jsonGenerator.ignoreNullFields", "false")
    try:
        assert table_checksum(rows).first()[0] == before
    finally:
        spark.conf.unset("spark.sql.jsonGenerator.ignoreNullFields")
