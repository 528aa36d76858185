"""Table descriptions for the six public-health feeds and the tables built from them.

A :class:`FeedSpec` names a feed, its key columns, its value columns with their stored
types, and which value columns a keyed upsert assigns.  Everything else in the library is
written against these descriptions, so the same code serves every feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DATE = "date"
LOCATION = "location_key"
FACT_KEYS = (DATE, LOCATION)
PROFILE_KEYS = (LOCATION,)

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class FeedSpec:
    """One feed and the raw table it lands in.

    ``values`` holds ``(column, type)`` pairs in feed order, with types in Spark DDL
    spelling.  ``merge_width`` is how many leading value columns an upsert assigns; the
    rest keep their stored value on update and are NULL on insert.  ``None`` means all.
    """

    name: str
    keys: tuple[str, ...]
    values: tuple[tuple[str, str], ...]
    merge_width: int | None = None

    @property
    def is_fact(self) -> bool:
        return DATE in self.keys

    @property
    def value_names(self) -> list[str]:
        return [c for c, _ in self.values]

    @property
    def columns(self) -> list[str]:
        """Stored column order: for a fact, ``date, location_key`` then values."""
        return list(self.keys) + self.value_names

    @property
    def merge_columns(self) -> list[str]:
        """Columns an upsert assigns from the batch: the keys and the listed values."""
        width = len(self.values) if self.merge_width is None else self.merge_width
        return list(self.keys) + self.value_names[:width]

    @property
    def first_value(self) -> str:
        return self.values[0][0]

    def schema(self) -> T.StructType:
        fields = [T.StructField(k, _TYPES["date" if k == DATE else "string"]) for k in self.keys]
        fields += [T.StructField(c, _TYPES[t]) for c, t in self.values]
        return T.StructType(fields)

    def type_of(self, column: str) -> T.DataType:
        return self.schema()[column].dataType


def _bigints(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, "bigint") for n in names)


def _doubles(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, "double") for n in names)


# Column names and order of the six feeds, as the public feeds publish them.
EPIDEMIOLOGY = FeedSpec(
    "epidemiology",
    FACT_KEYS,
    _bigints(
        "new_confirmed", "new_deceased", "new_recovered", "new_tested",
        "cumulative_confirmed", "cumulative_deceased", "cumulative_recovered", "cumulative_tested",
    ),
)
HOSPITALIZATIONS = FeedSpec(
    "hospitalizations",
    FACT_KEYS,
    _bigints(
        "new_hospitalized_patients", "cumulative_hospitalized_patients", "current_hospitalized_patients",
        "new_intensive_care_patients", "cumulative_intensive_care_patients", "current_intensive_care_patients",
        "new_ventilator_patients", "cumulative_ventilator_patients", "current_ventilator_patients",
    ),
)
MOBILITY = FeedSpec(
    "mobility",
    FACT_KEYS,
    _doubles(
        "mobility_retail_and_recreation", "mobility_grocery_and_pharmacy", "mobility_parks",
        "mobility_transit_stations", "mobility_workplaces", "mobility_residential",
    ),
)
# The upsert assigns only the first six vaccination values; the booster columns keep the
# stored value on update and are NULL on insert.
VACCINATIONS = FeedSpec(
    "vaccinations",
    FACT_KEYS,
    _bigints(
        "new_persons_vaccinated", "cumulative_persons_vaccinated",
        "new_persons_fully_vaccinated", "cumulative_persons_fully_vaccinated",
        "new_vaccine_doses_administered", "cumulative_vaccine_doses_administered",
        "new_persons_boosted", "cumulative_persons_boosted",
    ),
    merge_width=6,
)
DEMOGRAPHICS = FeedSpec(
    "demographics",
    PROFILE_KEYS,
    _bigints(
        "population", "population_male", "population_female", "population_rural",
        "population_urban", "population_largest_city", "population_clustered",
    )
    + _doubles("population_density", "human_development_index")
    + _bigints(
        "population_age_00_09", "population_age_10_19", "population_age_20_29",
        "population_age_30_39", "population_age_40_49", "population_age_50_59",
        "population_age_60_69", "population_age_70_79", "population_age_80_and_older",
    ),
)
HEALTH = FeedSpec(
    "health",
    PROFILE_KEYS,
    _doubles(
        "life_expectancy", "smoking_prevalence", "diabetes_prevalence", "infant_mortality_rate",
        "adult_male_mortality_rate", "adult_female_mortality_rate", "comorbidity_mortality_rate",
        "hospital_beds_per_1000", "nurses_per_1000", "physicians_per_1000",
        "health_expenditure_usd", "out_of_pocket_health_expenditure_usd",
    ),
)

FACTS = (EPIDEMIOLOGY, HOSPITALIZATIONS, MOBILITY, VACCINATIONS)
PROFILES = (DEMOGRAPHICS, HEALTH)
FEEDS = {f.name: f for f in FACTS + PROFILES}

# Order in which the daily raw load applies the batch to the raw tables.
UPSERT_ORDER = ("epidemiology", "demographics", "health", "hospitalizations", "mobility", "vaccinations")

LATEST_SUFFIX = "_latest"


def latest_name(name: str) -> str:
    """Name of the feed holding the newest batch of ``name``."""
    return name + LATEST_SUFFIX


def profile_value_columns() -> list[str]:
    return DEMOGRAPHICS.value_names + HEALTH.value_names


def fact_value_columns() -> list[str]:
    return [c for f in FACTS for c in f.value_names]


def wide_columns() -> list[str]:
    """Every stored column of the wide table, in stored order."""
    return [LOCATION, DATE] + fact_value_columns() + profile_value_columns()


def wide_schema() -> T.StructType:
    fields = [T.StructField(LOCATION, T.StringType()), T.StructField(DATE, T.DateType())]
    for spec in FACTS + PROFILES:
        fields += [f for f in spec.schema().fields if f.name not in spec.keys]
    return T.StructType(fields)


def wide_returned_columns() -> list[str]:
    """Columns the wide-table queries return: keys, fact values and two profile headlines."""
    return [LOCATION, DATE] + fact_value_columns() + [DEMOGRAPHICS.first_value, HEALTH.first_value]
