"""Joins that build the location profile and the wide table.

All joins are equi-joins on column names (SQL ``USING``): key columns appear once and a
NULL key never matches.  Repeats multiply: a place with two profile rows doubles its facts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small, stored_within
from tierflow.specs import DATE, FACT_KEYS, LOCATION, wide_columns

# How each fact feed joins onto the case counts when the wide table is built: hospital
# load and vaccinations are optional, mobility is required.
FACT_JOINS = (("hospitalizations", "left"), ("mobility", "inner"), ("vaccinations", "left"))

# Working column of facts that :func:`dealt_by_day` has dealt out.
_PLACES = "_places"


def build_profile(demographics: DataFrame, health: DataFrame) -> DataFrame:
    """Every place in either profile feed, demographics beside health figures.

    A full outer join on ``location_key`` followed by whole-row deduplication, which also
    removes exact repeats of either input.  A place with two differing demographics rows
    keeps two profile rows.  NULL-keyed rows never pair, so they bypass the join and are
    added back unpaired: inside a full outer join they would all hash to one task, which
    adaptive execution cannot split for that join type.
    """
    keyed = F.col(LOCATION).isNotNull()
    paired = demographics.where(keyed).join(health.where(keyed), [LOCATION], "full")
    columns = paired.columns
    unkeyed_demographics = demographics.where(~keyed)
    unkeyed_health = health.where(~keyed)
    for c in columns:
        if c not in unkeyed_demographics.columns:
            unkeyed_demographics = unkeyed_demographics.withColumn(c, F.lit(None).cast(paired.schema[c].dataType))
        if c not in unkeyed_health.columns:
            unkeyed_health = unkeyed_health.withColumn(c, F.lit(None).cast(paired.schema[c].dataType))
    return (
        paired.unionByName(unkeyed_demographics.select(*columns))
        .unionByName(unkeyed_health.select(*columns))
        .dropDuplicates()
    )


def attach_fact(df: DataFrame, fact: DataFrame, how: str) -> DataFrame:
    """Attach a daily fact feed on ``(date, location_key)``.

    ``how='left'`` keeps rows without a match with NULL values; ``how='inner'`` drops them.
    Both sides are hash-partitioned on the pair of keys, which spreads a place that reports
    many rows a day across its many days instead of a single task.  Frames of :func:`dealt_by_day`
    are joined where they are.
    """
    keys = (*FACT_KEYS, _PLACES) if _PLACES in df.columns and _PLACES in fact.columns else FACT_KEYS
    _check_no_clash(df, fact, keys)
    return df.join(fact, list(keys), how)


def attach_profile(
    df: DataFrame,
    profile: DataFrame,
    how: str,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Attach the location profile on ``location_key``.

    ``how='inner'`` drops places without a profile (the full rebuild), ``how='left'``
    keeps them with NULL profile columns (the incremental batch).  The profile is
    broadcast only when the stored feeds behind it are small; otherwise both sides shuffle on
    ``location_key`` and adaptive execution splits a skewed place's partition.
    """
    _check_no_clash(df, profile, (LOCATION,))
    return df.join(broadcast_if_small(profile, broadcast_max_bytes), [LOCATION], how)


def at_reporting_places(
    facts: Mapping[str, DataFrame], broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> dict[str, DataFrame]:
    """The fact feeds without places that a required feed never reports.

    :func:`denormalize` would drop those rows only after shuffling them.  Places are compared by a
    hash of 8 bytes, so a few such rows may stay, and are listed by a job of their own.  Nothing is left
    out where the required feed is small enough to be broadcast itself, or its places are too many.
    """
    kept = dict(facts)
    for required in (name for name, how in FACT_JOINS if how == "inner"):
        if stored_within(facts[required], broadcast_max_bytes):
            continue
        places = facts[required].select(F.xxhash64(LOCATION).alias("_place")).distinct()
        if 8 * places.count() <= broadcast_max_bytes:
            for name in kept.keys() - {required}:
                kept[name] = kept[name].join(F.broadcast(places), F.xxhash64(LOCATION) == F.col("_place"), "left_semi")
    return kept


def dealt_by_day(facts: Mapping[str, DataFrame], groups: int) -> dict[str, DataFrame]:
    """The fact feeds dealt out to tasks by day, each day in so many groups of places.

    :func:`denormalize` joins such feeds without shuffling them again, and its rows can be stored by day
    where they are.
    """
    places = F.pmod(F.xxhash64(LOCATION), F.lit(groups))
    return {name: fact.withColumn(_PLACES, places).repartition(DATE, _PLACES) for name, fact in facts.items()}


def denormalize(
    facts: Mapping[str, DataFrame],
    profile: DataFrame,
    profile_join: str,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
    place: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The wide table: case counts with hospital load, mobility, vaccinations and profile.

    Starts from ``facts['epidemiology']``, attaches the other fact feeds as
    :data:`FACT_JOINS` says, then the profile with ``profile_join``.  Columns come out as
    ``location_key, date``, the fact values in feed order, then the profile values.
    ``place`` may deal the joined facts out to tasks before the profile makes them wide; a profile that
    is broadcast leaves them there.
    """
    wide = facts["epidemiology"]
    for name, how in FACT_JOINS:
        wide = attach_fact(wide, facts[name], how)
    wide = wide.drop(_PLACES)
    if place:
        wide = place(wide)
    wide = attach_profile(wide, profile, profile_join, broadcast_max_bytes)
    return wide.select(*_wide_order(wide))


def _wide_order(df: DataFrame) -> list[str]:
    declared = [c for c in wide_columns() if c in df.columns]
    return declared + [c for c in df.columns if c not in declared]


def _check_no_clash(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> None:
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"value columns present on both sides of a join on {list(keys)}: {sorted(clash)}")


__all__ = ["FACT_JOINS", "at_reporting_places", "attach_fact", "attach_profile", "build_profile", "dealt_by_day", "denormalize"]
