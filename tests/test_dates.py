import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierflow.functions import parse_feed_date

CASES = [
    ("2021-03-04", dt.date(2021, 3, 4)),
    (" 2021-03-04 ", dt.date(2021, 3, 4)),
    ("2021-3-4", dt.date(2021, 3, 4)),
    ("2021-01-05 10:00:00", dt.date(2021, 1, 5)),
    ("2021-03-04T10:00", dt.date(2021, 3, 4)),
    ("2021", dt.date(2021, 1, 1)),
    ("2021-07", dt.date(2021, 7, 1)),
    ("2021-02-30", None),
    ("05/01/2021", None),
    ("", None),
    ("n/a", None),
    ("--", None),
    ("2021-03-04x", None),
    ("12021-01-01", None),
    ("+2021-01-01", None),
    ("2021-13-01", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_rule(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "d string")
        got = [r[0] for r in df.select(parse_feed_date("d")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [want for _, want in CASES]


def test_date_rule_keeps_dates(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 2),)], "d date")
    assert df.select(parse_feed_date(F.col("d"))).first()[0] == dt.date(2021, 1, 2)
