"""Hand-made cases of dates, money means and quoted line breaks."""

from datetime import date

from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_doc_date
from shopfloor.functions.ratios import mean_money
from shopfloor.schema import FEED_SCHEMA
from shopfloor.sources.feed import read_feed


def test_a_date_ends_where_the_text_ends(spark):
    rows = spark.createDataFrame([("2024-01-02\n",), ("2024-01-02",)], "d string")
    assert [r.day for r in rows.select(parse_doc_date("d").alias("day")).collect()] == [None, date(2024, 1, 2)]


def test_a_money_mean_is_rounded_once(spark):
    # 62 cents over 1800 rows are 0.000344444..., which needs more than eight places.
    rows = spark.range(1800).select(F.when(F.col("id") < 62, 0.01).otherwise(0).cast("decimal(12,2)").alias("m"))
    assert rows.select(mean_money("m", 9)).first()[0] == 0.000344444


def test_quoted_line_breaks_survive(spark, tmp_path):
    # One made-up feed line whose customer name holds a line break.
    values = {"seq": "1", "arrived_at": "2024-01-02T00:00:00.000000Z", "cust_name": '"two\nlines"'}
    names = FEED_SCHEMA.fieldNames()
    (tmp_path / "feed.csv").write_text(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")
    assert [r.cust_name for r in read_feed(spark, str(tmp_path / "feed.csv"), "csv").collect()] == ["two\nlines"]
