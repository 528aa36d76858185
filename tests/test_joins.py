"""Profile and fact joins: NULL keys, repeats and a hot place, broadcast or shuffled."""

import collections
import datetime as dt

import pytest

from tierflow.operators import attach_fact, attach_profile, build_profile
from tierflow.operators.joins import at_reporting_places, denormalize

D = dt.date(2021, 1, 1)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_profile_null_keys_and_repeats(spark):
    demo = spark.createDataFrame(
        [("AA", 1), ("AA", 1), ("AA", 2), (None, 5), (None, None)], "location_key string, population bigint"
    )
    health = spark.createDataFrame([("AA", 80.0), ("BB", 70.0), (None, None)], "location_key string, life double")
    got = _bag(build_profile(demo, health))
    assert got == collections.Counter(
        {("AA", 1, 80.0): 1, ("AA", 2, 80.0): 1, ("BB", None, 70.0): 1, (None, 5, None): 1, (None, None, None): 1}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_profile_join_same_when_shuffled(spark, how):
    facts = spark.createDataFrame(
        [(D, "XQ", i) for i in range(500)] + [(D, "AA", 1), (D, None, 2), (D, "ZZ", 3)],
        "date date, location_key string, new_confirmed bigint",
    )
    profile = spark.createDataFrame(
        [("XQ", 10), ("AA", 20), ("AA", 21), (None, 30)], "location_key string, population bigint"
    )
    broadcast = _bag(attach_profile(facts, profile, how, broadcast_max_bytes=1000))
    shuffled = _bag(attach_profile(facts, profile, how, broadcast_max_bytes=0))
    assert broadcast == shuffled
    assert broadcast[("AA", D, 1, 20)] == 1 and broadcast[("AA", D, 1, 21)] == 1
    assert sum(n for k, n in broadcast.items() if k[0] == "XQ") == 500
    assert (("ZZ", D, 3, None) in broadcast) == (how == "left")
    assert ((None, D, 2, None) in broadcast) == (how == "left")


def test_fact_join_repeats_multiply(spark):
    epi = spark.createDataFrame([(D, "AA", 1), (D, "AA", 2), (None, "AA", 3)], "date date, location_key string, c bigint")
    hosp = spark.createDataFrame([(D, "AA", 7), (D, "AA", 8), (None, "AA", 9)], "date date, location_key string, h bigint")
    assert attach_fact(epi, hosp, "left").count() == 5
    assert attach_fact(epi, hosp, "inner").count() == 4


def test_clashing_value_columns_are_rejected(spark):
    a = spark.createDataFrame([(D, "AA", 1)], "date date, location_key string, v bigint")
    with pytest.raises(ValueError):
        attach_fact(a, a, "left")


def test_places_without_required_feed_go_before_the_joins(spark):
    def fact(column, places):
        return spark.createDataFrame([(D, place, i) for i, place in enumerate(places)], f"date date, location_key string, {column} bigint")

    facts = {
        "epidemiology": fact("c", ["AA"] * 5 + ["BB", "BB", "CC", None]),
        "hospitalizations": fact("h", ["AA", "CC", None]),
        "mobility": fact("m", ["AA", "BB", "BB", None, "DD"] * 4),
        "vaccinations": fact("v", ["BB", "CC"]),
    }
    few = at_reporting_places(facts, broadcast_max_bytes=50)
    assert {name: df.count() for name, df in few.items()} == {"epidemiology": 8, "hospitalizations": 2, "mobility": 20, "vaccinations": 1}
    assert "CC" not in {row.location_key for name in few for row in few[name].collect()}
    too_many = at_reporting_places(facts, broadcast_max_bytes=20)
    assert too_many["epidemiology"].count() == 9

    profile = spark.createDataFrame([("AA", 1), ("BB", 2), ("CC", 3)], "location_key string, population bigint")
    whole = _bag(denormalize(facts, profile, "inner"))
    assert _bag(denormalize(few, profile, "inner")) == whole and sum(whole.values()) == 5 * 4 + 2 * 8
