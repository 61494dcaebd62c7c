from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.functions import customer_id_text, elapsed_days, line_total, shift_days


def test_customer_id_text(spark):
    df = spark.createDataFrame(
        [(104233.0,), (-7.5,), (-0.5,), (12.999,), (1e19,), (None,), (float("nan"),)], "c double"
    )
    got = [r[0] for r in df.select(customer_id_text("c")).collect()]
    assert got == ["104233", "-7", "0", "12", "10000000000000000000", None, None]


def test_elapsed_days_counts_24_hour_periods(spark):
    df = spark.createDataFrame(
        [(datetime(2010, 1, 1, 23, 0), datetime(2010, 1, 3, 1, 0)), (datetime(2010, 1, 1), datetime(2010, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [1, 0]


def test_shift_days_keeps_time_of_day(spark):
    df = spark.createDataFrame([(datetime(2010, 12, 9, 20, 0),)], "a timestamp_ntz")
    r = df.select(shift_days("a", 1).alias("p"), shift_days("a", -90).alias("m")).first()
    assert r["p"] == datetime(2010, 12, 10, 20, 0)
    assert r["m"] == datetime(2010, 9, 10, 20, 0)


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("5.100")), (None, Decimal("1.000")), (-2, Decimal("0.333"))],
                               "q bigint, p decimal(12,3)")
    out = df.select(line_total("q", "p").alias("t"))
    assert out.schema["t"].dataType.simpleString() == "decimal(33,3)"
    assert [r[0] for r in out.collect()] == [Decimal("15.300"), None, Decimal("-0.666")]


def test_session_zone_does_not_change_elapsed_days(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(datetime(2010, 3, 13, 12, 0), datetime(2010, 3, 15, 11, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(elapsed_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert F is not None
