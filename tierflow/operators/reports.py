"""Analyses across the fact feeds: weekly situation, lag from mobility to cases, waves of infection, late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.specs import DATE, LOCATION

MAX_LAG_DAYS = 28
#: A wave lasts while a place has this many new cases a week per 100,000 people.
WAVE_RATE = 50
WEEK_DAYS = 7


def _keyed(fact: DataFrame) -> DataFrame:
    """A fact's rows that have a day and a place, exact repeats once."""
    return fact.where(F.col(DATE).isNotNull() & F.col(LOCATION).isNotNull()).distinct()


def weekly_situation(facts: dict[str, DataFrame], demographics: DataFrame) -> DataFrame:
    """One row per place and week (Monday to Sunday) in which any of the four facts has a row.

    Each fact is summed up by itself before the facts meet, so the rows of one never multiply
    another's, and a place that reports many rows is reduced before the shuffle.  Sums and
    means skip NULLs.  Cases per 100,000 people take the largest population known for the place.
    """
    measures = {
        "confirmed": ("epidemiology", F.sum("new_confirmed")),
        "deceased": ("epidemiology", F.sum("new_deceased")),
        "doses": ("vaccinations", F.sum("new_vaccine_doses_administered")),
        "hospitalized": ("hospitalizations", F.avg("current_hospitalized_patients")),
        "workplaces": ("mobility", F.avg("mobility_workplaces")),
    }
    weeks = None
    for name, fact in facts.items():
        own = [measure.alias(column) for column, (source, measure) in measures.items() if source == name]
        week = F.date_trunc("week", DATE).cast("date").alias("week_start")
        part = _keyed(fact).groupBy(LOCATION, week).agg(*own)
        weeks = part if weeks is None else weeks.unionByName(part, allowMissingColumns=True)
    report = weeks.groupBy(LOCATION, "week_start").agg(*[F.max(column).alias(column) for column in measures])
    people = demographics.where("population > 0").groupBy(LOCATION).agg(F.max("population").alias("people"))
    rate = F.col("confirmed") * F.lit(100000.0) / F.col("people")
    return report.join(people, LOCATION, "left").withColumn("confirmed_per_100k", rate).drop("people")


def mobility_case_lag(epidemiology: DataFrame, mobility: DataFrame) -> DataFrame:
    """Correlation of workplace mobility with the new cases 0 to 28 days later, for each place.

    ``strongest`` marks the place's lag with the largest absolute correlation, the shortest of
    equals.  The correlation is NULL when one side never varies.  Days meet in blocks as long as
    the range of lags, so each mobility row is sent to two blocks instead of once for every lag.
    """
    block = F.floor(F.unix_date(DATE) / (MAX_LAG_DAYS + 1))
    cases = _keyed(epidemiology).groupBy(LOCATION, DATE).agg(F.sum("new_confirmed").cast("double").alias("cases"))
    moves = _keyed(mobility).groupBy(LOCATION, DATE).agg(F.avg("mobility_workplaces").alias("moves"))
    later = cases.where("cases IS NOT NULL").select(LOCATION, block.alias("block"), F.col(DATE).alias("case_day"), "cases")
    pairs = (
        moves.where("moves IS NOT NULL")
        .withColumn("block", F.explode(F.array(block, block + 1)))
        .join(later, [LOCATION, "block"])
        .withColumn("lag_days", F.date_diff("case_day", DATE))
        .where(F.col("lag_days").between(0, MAX_LAG_DAYS))
    )
    varies = (F.min("moves") < F.max("moves")) & (F.min("cases") < F.max("cases"))
    correlation = F.try_divide(F.covar_pop("moves", "cases"), F.stddev_pop("moves") * F.stddev_pop("cases"))
    lags = pairs.groupBy(LOCATION, "lag_days").agg(
        F.count(F.lit(1)).alias("day_pairs"), F.when(varies, F.round(correlation, 6)).alias("correlation")
    )
    strength = Window.partitionBy(LOCATION).orderBy(F.abs("correlation").desc_nulls_last(), "lag_days")
    return lags.withColumn("strongest", (F.row_number().over(strength) == 1) & F.col("correlation").isNotNull())


def outbreak_waves(epidemiology: DataFrame, hospitalizations: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per place and wave: the longest unbroken runs of days whose weekly rate is ``WAVE_RATE`` or more.

    A day's rate is the new cases of that day and the six before per 100,000 people of the place's
    largest known population; days without a row count as 0, and so do NULLs.  Places without a
    population are left out.  All rows of a day are summed up before days are compared, so the
    windows see one row for each place and day, however many a place reports.
    """
    people = demographics.where("population > 0").groupBy(LOCATION).agg(F.max("population").alias("people"))
    cases = _keyed(epidemiology).groupBy(LOCATION, DATE).agg(
        F.coalesce(F.sum("new_confirmed"), F.lit(0)).alias("confirmed"), F.coalesce(F.sum("new_deceased"), F.lit(0)).alias("deceased")
    )
    patients = _keyed(hospitalizations).groupBy(LOCATION, DATE).agg(F.sum("current_hospitalized_patients").alias("patients"))
    by_day = Window.partitionBy(LOCATION).orderBy(DATE)
    # A row counts for six more days, so the missing ones among them are added.
    last = F.least(F.date_add(DATE, WEEK_DAYS - 1), F.date_sub(F.lead(DATE).over(by_day), 1))
    days = cases.join(people, LOCATION).withColumn("last", last).withColumn("day", F.explode(F.sequence(DATE, "last")))
    reported = lambda column: F.when(F.col("day") == F.col(DATE), F.col(column)).otherwise(0).alias(column)
    week = Window.partitionBy(LOCATION).orderBy(F.unix_date(DATE)).rangeBetween(1 - WEEK_DAYS, 0)
    high = (
        days.select(LOCATION, "people", reported("confirmed"), reported("deceased"), F.col("day").alias(DATE))
        .withColumn("rate", F.sum("confirmed").over(week) * F.lit(100000.0) / F.col("people"))
        .where(F.col("rate") >= WAVE_RATE)
        .withColumn("wave", F.unix_date(DATE) - F.row_number().over(by_day))
    )
    return (
        high.join(patients, [LOCATION, DATE], "left")
        .groupBy(LOCATION, "wave")
        .agg(
            F.min(DATE).alias("first_day"),
            F.max(DATE).alias("last_day"),
            F.max_by(DATE, F.struct("rate", -F.unix_date(DATE))).alias("peak_day"),
            F.max("rate").alias("peak_rate"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("deceased").alias("deceased"),
            F.max("patients").alias("hospital_peak"),
        )
        .drop("wave")
    )


def reporting_delay(landed: DataFrame) -> DataFrame:
    """How each day's case total changed from one landed file (``landed_on``) to the next.

    A place's value for a day is that of the newest file so far that has one, the largest if the file
    has several.  Each value is turned into its change against the one before; the changes are
    summed up by day and file, so only that small table is carried on to files without the day.
    """
    usable = landed.where(F.col(DATE).isNotNull() & F.col(LOCATION).isNotNull() & F.col("new_confirmed").isNotNull())
    known = usable.groupBy(DATE, LOCATION, "landed_on").agg(F.max("new_confirmed").cast("double").alias("value"))
    before = F.lag("value").over(Window.partitionBy(DATE, LOCATION).orderBy("landed_on"))
    changes = (
        known.withColumn("before", before)
        .groupBy(DATE, "landed_on")
        .agg(
            F.count_if(F.col("before").isNull()).alias("added"),
            F.count_if(F.col("value") != F.col("before")).alias("revised"),
            F.sum(F.col("value") - F.coalesce("before", F.lit(0.0))).alias("change"),
        )
    )
    by_file = Window.partitionBy(DATE).orderBy("landed_on")
    files = landed.agg(F.array_sort(F.collect_set("landed_on"))).scalar()
    until = F.lead("landed_on").over(by_file)
    return (
        changes.select("*", F.sum("added").over(by_file).alias("places"), F.sum("change").over(by_file).alias("confirmed"), until.alias("until"))
        .withColumn("files", files)
        .withColumn("file", F.explode(F.filter("files", lambda f: (f >= F.col("landed_on")) & F.coalesce(f < F.col("until"), F.lit(True)))))
        .select(
            DATE,
            F.col("file").alias("landed_on"),
            "places",
            "confirmed",
            *(F.when(F.col("file") == F.col("landed_on"), F.col(c)).otherwise(0).alias(f"{c}_places") for c in ("added", "revised")),
        )
    )
