"""DuckDB SQL stating what the jobs return, to test them against an independent engine.

The SQL runs over the landed feeds registered as views under their names
(``epidemiology``, ``epidemiology_latest``, ...).  Each constant below is named for what
it computes; :func:`expected_sql` maps job names to them.  The statements are built
from the same column lists as the library (:mod:`tierflow.specs`) but restate every rule
-- the date rule, join types, whole-row deduplication, the upsert rules and the order
in which a failing run stops -- in plain SQL.
"""

from __future__ import annotations

from tierflow.specs import (
    DEMOGRAPHICS,
    EPIDEMIOLOGY,
    FACTS,
    FEEDS,
    HEALTH,
    MOBILITY,
    PROFILES,
    UPSERT_ORDER,
    VACCINATIONS,
    FeedSpec,
    wide_columns,
    wide_returned_columns,
)


def _q(name: str) -> str:
    return '"' + name + '"'


def _cols(names, prefix: str = "") -> str:
    return ", ".join(prefix + _q(c) for c in names)


def parse_date(col: str) -> str:
    """The feed date rule in DuckDB: trimmed ``Y[-M[-D[ or T...]]]``, a real day, else NULL."""
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    year = f"regexp_extract({trimmed}, '^([0-9]{{4}})', 1)"
    month = f"coalesce(nullif(regexp_extract({trimmed}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1')"
    dom = f"coalesce(nullif(regexp_extract({trimmed}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1')"
    return (
        f"CASE WHEN regexp_matches({trimmed}, '^[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?$', 's') "
        f"THEN TRY_CAST(try_strptime({year} || '-' || {month} || '-' || {dom}, '%Y-%m-%d') AS DATE) END"
    )


def _to_stored(spec: FeedSpec, col: str, source: str) -> str:
    """Cast a landed value to the stored type: DOUBLE to BIGINT truncates toward zero."""
    kind = dict(spec.values).get(col)
    if kind == "bigint":
        return f"TRY_CAST(trunc({source}{_q(col)}) AS BIGINT)"
    if kind == "double":
        return f"CAST({source}{_q(col)} AS DOUBLE)"
    return f"{source}{_q(col)}"


def _feed_view(spec: FeedSpec, table: str, typed: bool) -> str:
    """A landed feed with its date parsed; ``typed`` casts values to the stored types."""
    cols = []
    for c in spec.columns:
        if c == "date":
            cols.append(f"{parse_date(_q('date'))} AS {_q(c)}")
        elif typed:
            cols.append(f"{_to_stored(spec, c, '')} AS {_q(c)}")
        else:
            cols.append(_q(c))
    distinct = "" if spec.is_fact else "DISTINCT "
    return f"SELECT {distinct}{', '.join(cols)} FROM {table}"


def _profile(demographics: str, health: str) -> str:
    cols = [f"coalesce(d.{_q('location_key')}, h.{_q('location_key')}) AS {_q('location_key')}"]
    cols += [f"d.{_q(c)}" for c in DEMOGRAPHICS.value_names] + [f"h.{_q(c)}" for c in HEALTH.value_names]
    return (
        f"SELECT DISTINCT {', '.join(cols)} FROM {demographics} d "
        f"FULL JOIN {health} h ON d.{_q('location_key')} = h.{_q('location_key')}"
    )


def _wide(epi: str, hosp: str, mob: str, vacc: str, profile: str, profile_join: str) -> str:
    """The wide table: epidemiology, left hospital, inner mobility, left vaccinations, profile."""
    select = [f"e.{_q('location_key')}", f"e.{_q('date')}"]
    select += [f"e.{_q(c)}" for c in EPIDEMIOLOGY.value_names]
    for alias, spec in (("h", FACTS[1]), ("m", MOBILITY), ("v", VACCINATIONS)):
        select += [f"{alias}.{_q(c)}" for c in spec.value_names]
    select += [f"p.{_q(c)}" for c in DEMOGRAPHICS.value_names + HEALTH.value_names]

    def on(a: str) -> str:
        return f"e.{_q('date')} = {a}.{_q('date')} AND e.{_q('location_key')} = {a}.{_q('location_key')}"

    return (
        f"SELECT {', '.join(select)} FROM {epi} e "
        f"LEFT JOIN {hosp} h ON {on('h')} "
        f"JOIN {mob} m ON {on('m')} "
        f"LEFT JOIN {vacc} v ON {on('v')} "
        f"{'JOIN' if profile_join == 'inner' else 'LEFT JOIN'} {profile} p ON e.{_q('location_key')} = p.{_q('location_key')}"
    )


def _views(latest: bool = True) -> str:
    """CTEs: raw feeds as stored by the full load, latest batches, profiles, W and B."""
    parts = []
    for spec in FACTS + PROFILES:
        parts.append(f"raw_{spec.name} AS ({_feed_view(spec, spec.name, typed=False)})")
    if latest:
        for spec in FACTS + PROFILES:
            parts.append(f"new_{spec.name} AS ({_feed_view(spec, spec.name + '_latest', typed=False)})")
    parts.append(f"profile AS ({_profile('raw_demographics', 'raw_health')})")
    parts.append(
        "w_all AS ("
        + _wide("raw_epidemiology", "raw_hospitalizations", "raw_mobility", "raw_vaccinations", "profile", "inner")
        + ")"
    )
    if latest:
        parts.append(f"new_profile AS ({_profile('new_demographics', 'new_health')})")
        parts.append(
            "b_all AS ("
            + _wide("new_epidemiology", "new_hospitalizations", "new_mobility", "new_vaccinations", "new_profile", "left")
            + ")"
        )
    return "WITH " + ",\n".join(parts)


def _returned(table: str, where: str = "") -> str:
    return f"SELECT {_cols(wide_returned_columns())} FROM {table}" + (f" WHERE {where}" if where else "")


def _merge_ctes(name: str, target: str, source: str, keys, assigned, all_cols, casts, failed_before: str) -> list[str]:
    """CTEs for one upsert: ``{name}_bad`` flags an ambiguous match, ``{name}`` the result.

    The result is the merge when neither this step nor an earlier one (``failed_before``)
    failed; otherwise the target unchanged.  ``casts`` maps a column to the expression
    that converts the source value to the target type.
    """
    on_ts = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in keys)
    key_ok = " AND ".join(f"{_q(k)} IS NOT NULL" for k in keys)
    upd_cols = []
    for c in all_cols:
        if c in assigned:
            upd_cols.append(f"CASE WHEN s.__hit THEN {casts(c, 's.')} ELSE t.{_q(c)} END AS {_q(c)}")
        else:
            upd_cols.append(f"t.{_q(c)}")
    ins_cols = [f"{casts(c, 's.')} AS {_q(c)}" if c in assigned else f"NULL AS {_q(c)}" for c in all_cols]
    return [
        f"{name}_src AS (SELECT *, true AS __hit FROM {source})",
        f"{name}_rep AS (SELECT {_cols(keys)} FROM {source} WHERE {key_ok} GROUP BY ALL HAVING count(*) > 1)",
        f"{name}_bad AS (SELECT ({failed_before}) OR EXISTS (SELECT 1 FROM {name}_rep s JOIN {target} t ON {on_ts}) AS b)",
        f"{name}_merged AS (SELECT {', '.join(upd_cols)} FROM {target} t LEFT JOIN {name}_src s ON {on_ts} "
        f"UNION ALL SELECT {', '.join(ins_cols)} FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {on_ts}))",
        f"{name} AS (SELECT * FROM {name}_merged WHERE NOT (SELECT b FROM {name}_bad) "
        f"UNION ALL SELECT * FROM {target} WHERE (SELECT b FROM {name}_bad))",
    ]


def _raw_cast(spec: FeedSpec):
    return lambda c, src: _to_stored(spec, c, src)


def _raw_upserts(runs: int, before: str = "raw", own_columns: tuple[str, ...] = ()) -> tuple[list[str], dict[str, str]]:
    """CTEs applying the latest batches to the raw tables ``runs`` times, in the fixed order.

    A failing table stops the run: it and every later table keep their previous state,
    and a later run starts again from the first table.
    """
    ctes: list[str] = []
    state = {spec.name: f"{before}_{spec.name}" for spec in FACTS + PROFILES}
    for run in range(1, runs + 1):
        failed = "false"
        for name in UPSERT_ORDER:
            spec = FEEDS[name]
            step = f"r{run}_{name}"
            ctes += _merge_ctes(
                step, state[name], f"new_{name}", spec.keys, spec.merge_columns, [*spec.columns, *own_columns], _raw_cast(spec), failed
            )
            failed = f"SELECT b FROM {step}_bad"
            state[name] = step
    return ctes, state


def _report(state: dict[str, str]) -> str:
    parts = []
    for spec in FACTS + PROFILES:
        null_key = " OR ".join(f"{_q(k)} IS NULL" for k in spec.keys)
        kind = dict(spec.values)[spec.first_value]
        summed = f"CAST({_q(spec.first_value)} AS DECIMAL(38,0))" if kind == "bigint" else _q(spec.first_value)
        value = f"CAST(sum({summed}) AS DOUBLE)"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {null_key}) AS BIGINT) AS null_key_rows, {value} AS value_sum "
            f"FROM {state[spec.name]}"
        )
    return " UNION ALL ".join(parts)


def _wide_cast(c: str, src: str) -> str:
    for spec in FACTS + PROFILES:
        if c in spec.value_names:
            return _to_stored(spec, c, src)
    return f"{src}{_q(c)}"


def _wide_merges(times: int, after_raw_failure: str | None = None) -> list[str]:
    """CTEs merging B into W ``times`` times; ``after_raw_failure`` skips them all when true."""
    ctes = []
    target = "w_all"
    failed = after_raw_failure or "false"
    for i in range(1, times + 1):
        step = f"wm{i}"
        ctes += _merge_ctes(step, target, "b_all", ("date", "location_key"), wide_columns(), wide_columns(), _wide_cast, failed)
        failed = f"SELECT b FROM {step}_bad"
        target = step
    return ctes


def _with(extra: list[str]) -> str:
    return _views() + (",\n" + ",\n".join(extra) if extra else "")


# --- single operators over the feeds -------------------------------------------------

PARSED_EPIDEMIOLOGY = _views(latest=False) + "\nSELECT * FROM raw_epidemiology"
DISTINCT_DEMOGRAPHICS = "SELECT DISTINCT * FROM demographics"
LOCATION_PROFILE = _views(latest=False) + "\nSELECT * FROM profile"
CASES_WITH_HOSPITAL_LOAD = _views(latest=False) + (
    f"\nSELECT e.*, {_cols(FACTS[1].value_names, 'h.')} FROM raw_epidemiology e LEFT JOIN raw_hospitalizations h "
    f"ON e.{_q('date')} = h.{_q('date')} AND e.{_q('location_key')} = h.{_q('location_key')}"
)
CASES_WITH_MOBILITY = _views(latest=False) + (
    f"\nSELECT e.*, {_cols(MOBILITY.value_names, 'm.')} FROM raw_epidemiology e JOIN raw_mobility m "
    f"ON e.{_q('date')} = m.{_q('date')} AND e.{_q('location_key')} = m.{_q('location_key')}"
)


def _cases_with_profile(how: str) -> str:
    cols = [f"e.{_q('location_key')}", f"e.{_q('date')}"] + [f"e.{_q(c)}" for c in EPIDEMIOLOGY.value_names]
    cols += [f"p.{_q(c)}" for c in DEMOGRAPHICS.value_names + HEALTH.value_names]
    return _views(latest=False) + (
        f"\nSELECT {', '.join(cols)} FROM raw_epidemiology e {how} profile p "
        f"ON e.{_q('location_key')} = p.{_q('location_key')}"
    )


CASES_WITH_PROFILE = _cases_with_profile("JOIN")
CASES_WITH_OPTIONAL_PROFILE = _cases_with_profile("LEFT JOIN")
WIDE_TABLE = _views(latest=False) + "\n" + _returned("w_all")
BATCH_BUFFER = _views() + "\n" + _returned("b_all")
BATCH_DISTINCT_ROWS = _views() + "\nSELECT CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM b_all)"
WIDE_PREVIOUS_DAY = _views(latest=False) + "\n" + _returned("w_all", f"{_q('date')} = DATE '2022-09-27'")
WIDE_RECENT_DAYS = _views(latest=False) + "\n" + _returned(
    "w_all", f"{_q('date')} IN (DATE '2022-09-26', DATE '2022-09-27')"
)
BATCH_VACCINATIONS = _views() + f"\nSELECT {_cols(VACCINATIONS.columns[:8])} FROM b_all"
WIDE_RECORD_COUNT = _views(latest=False) + "\nSELECT CAST(count(*) AS BIGINT) AS record_count FROM w_all"
PARSED_MOBILITY = _views(latest=False) + "\nSELECT * FROM raw_mobility"
CSV_EPIDEMIOLOGY = _views(latest=False) + (
    f"\nSELECT * REPLACE (nullif({_q('location_key')}, '') AS {_q('location_key')}) FROM raw_epidemiology"
)

# --- raw layer -------------------------------------------------------------------------

RAW_FULL_LOAD_REPORT = _views(latest=False) + "\n" + _report({s.name: f"raw_{s.name}" for s in FACTS + PROFILES})

_ONE_RUN, _AFTER_ONE_RUN = _raw_upserts(1)
_TWO_RUNS, _AFTER_TWO_RUNS = _raw_upserts(2)
RAW_DAILY_LOAD_REPORT = _with(_ONE_RUN) + "\n" + _report(_AFTER_ONE_RUN)
RAW_DAILY_LOAD_REPLAYED_REPORT = _with(_TWO_RUNS) + "\n" + _report(_AFTER_TWO_RUNS)


def _single_upsert(name: str) -> str:
    spec = FEEDS[name]
    ctes = _merge_ctes("u", f"raw_{name}", f"new_{name}", spec.keys, spec.merge_columns, spec.columns, _raw_cast(spec), "false")
    return _with(ctes) + "\nSELECT * FROM u"


UPSERTED_EPIDEMIOLOGY = _single_upsert("epidemiology")
UPSERTED_HOSPITALIZATIONS = _single_upsert("hospitalizations")
UPSERTED_MOBILITY = _single_upsert("mobility")
UPSERTED_VACCINATIONS = _single_upsert("vaccinations")
UPSERTED_DEMOGRAPHICS = _single_upsert("demographics")
UPSERTED_HEALTH = _single_upsert("health")

# --- wide and serving layers -------------------------------------------------------------

WIDE_AFTER_MERGE = _with(_wide_merges(1)) + "\n" + _returned("wm1")
WIDE_AFTER_MERGE_REPLAYED = _with(_wide_merges(2)) + "\n" + _returned("wm2")
WIDE_REBUILT_AFTER_DAILY_LOAD = _with(
    _ONE_RUN
    + [f"rebuilt_profile AS ({_profile(_AFTER_ONE_RUN['demographics'], _AFTER_ONE_RUN['health'])})"]
    + [
        "rebuilt AS ("
        + _wide(
            _AFTER_ONE_RUN["epidemiology"],
            _AFTER_ONE_RUN["hospitalizations"],
            _AFTER_ONE_RUN["mobility"],
            _AFTER_ONE_RUN["vaccinations"],
            "rebuilt_profile",
            "inner",
        )
        + ")"
    ]
) + "\n" + _returned("rebuilt")

_DAY = f"{_q('date')} = DATE '2022-09-30'"
SERVING_AFTER_DAILY_APPEND = (
    _with(_wide_merges(1)) + "\n" + _returned("w_all") + "\nUNION ALL " + _returned("wm1", _DAY)
)
SERVING_AFTER_DAILY_APPEND_REPLAYED = (
    _with(_wide_merges(1))
    + "\n"
    + _returned("w_all")
    + "\nUNION ALL "
    + _returned("wm1", _DAY)
    + "\nUNION ALL "
    + _returned("wm1", _DAY)
)
SERVING_AFTER_BACKFILL = (
    _with(_wide_merges(1))
    + "\n"
    + _returned("w_all")
    + "\nUNION ALL "
    + _returned("wm1", f"{_q('date')} BETWEEN DATE '2022-09-24' AND DATE '2022-09-30'")
)

# The daily run stops at the first failure: a failed raw upsert means no merge and no
# append, a failed merge means no append.
_RAW_FAILED = " OR ".join(f"(SELECT b FROM r1_{name}_bad)" for name in UPSERT_ORDER)
SERVING_AFTER_DAILY_RUN = (
    _with(_ONE_RUN + _wide_merges(1, after_raw_failure=_RAW_FAILED))
    + "\n"
    + _returned("w_all")
    + "\nUNION ALL "
    + _returned("wm1", _DAY + " AND NOT (SELECT b FROM wm1_bad)")
)

_KEYED = "WHERE date IS NOT NULL AND location_key IS NOT NULL"


def _keyed(spec: FeedSpec) -> str:
    """A full fact feed's distinct rows that have a day and a place."""
    return f"(SELECT DISTINCT * FROM ({_feed_view(spec, spec.name, typed=True)}) {_KEYED})"


def _weekly(spec: FeedSpec, measures: str) -> str:
    return (
        f"(SELECT location_key, CAST(date_trunc('week', date) AS DATE) AS week_start, {measures} "
        f"FROM {_keyed(spec)} GROUP BY ALL)"
    )


WEEKLY_SITUATION = f"""
SELECT location_key, week_start, confirmed, deceased, doses, hospitalized, workplaces,
       confirmed * 100000.0::DOUBLE / people AS confirmed_per_100k
FROM {_weekly(EPIDEMIOLOGY, "CAST(sum(new_confirmed) AS BIGINT) AS confirmed, CAST(sum(new_deceased) AS BIGINT) AS deceased")}
FULL JOIN {_weekly(FEEDS["hospitalizations"], "avg(current_hospitalized_patients) AS hospitalized")} USING (location_key, week_start)
FULL JOIN {_weekly(MOBILITY, "avg(mobility_workplaces) AS workplaces")} USING (location_key, week_start)
FULL JOIN {_weekly(VACCINATIONS, "CAST(sum(new_vaccine_doses_administered) AS BIGINT) AS doses")} USING (location_key, week_start)
LEFT JOIN (SELECT location_key, max(population) AS people FROM demographics WHERE population > 0 GROUP BY ALL) USING (location_key)
"""

MOBILITY_CASE_LAG = f"""
WITH c AS (SELECT location_key, date, CAST(sum(new_confirmed) AS DOUBLE) AS cases FROM {_keyed(EPIDEMIOLOGY)} GROUP BY ALL),
m AS (SELECT location_key, date, avg(mobility_workplaces) AS moves FROM {_keyed(MOBILITY)} GROUP BY ALL),
lags AS (
  SELECT m.location_key, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS day_pairs,
         CASE WHEN min(moves) < max(moves) AND min(cases) < max(cases) THEN round(corr(moves, cases), 6) END AS correlation
  FROM m CROSS JOIN range(0, 29) AS days(lag_days)
  JOIN c ON c.location_key = m.location_key AND c.date = m.date + CAST(lag_days AS INTEGER)
  WHERE moves IS NOT NULL AND cases IS NOT NULL GROUP BY ALL)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
  PARTITION BY location_key ORDER BY abs(correlation) DESC NULLS LAST, lag_days) = 1 AS strongest
FROM lags
"""


OUTBREAK_WAVES = f"""
WITH cases AS (SELECT location_key, date, sum(new_confirmed) AS confirmed, sum(new_deceased) AS deceased FROM {_keyed(EPIDEMIOLOGY)} GROUP BY ALL),
patients AS (SELECT location_key, date, sum(current_hospitalized_patients) AS patients FROM {_keyed(FEEDS["hospitalizations"])} GROUP BY ALL),
people AS (SELECT location_key, max(population) AS people FROM demographics WHERE population > 0 GROUP BY ALL),
days AS (SELECT DISTINCT location_key, date + CAST(later AS INTEGER) AS date FROM cases CROSS JOIN range(0, 7) AS week(later)),
rates AS (
  SELECT d.location_key, d.date, coalesce(sum(c.confirmed), 0) * 100000.0::DOUBLE / people AS rate FROM days d JOIN people USING (location_key)
  JOIN cases c ON c.location_key = d.location_key AND c.date BETWEEN d.date - 6 AND d.date GROUP BY d.location_key, d.date, people),
high AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location_key ORDER BY date) AS INTEGER) AS wave FROM rates WHERE rate >= 50)
SELECT location_key, min(date) AS first_day, max(date) AS last_day, arg_max(date, (rate, -epoch(date))) AS peak_day, max(rate) AS peak_rate,
       CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed, CAST(coalesce(sum(deceased), 0) AS BIGINT) AS deceased,
       CAST(max(patients) AS BIGINT) AS hospital_peak
FROM high LEFT JOIN cases USING (location_key, date) LEFT JOIN patients USING (location_key, date) GROUP BY location_key, wave
"""

REPORTING_DELAY = f"""
WITH files AS (SELECT DISTINCT landed_on FROM epidemiology_landed),
held AS (
  SELECT date, location_key, landed_on, max(new_confirmed) AS value
  FROM (SELECT * REPLACE ({parse_date("date")} AS date) FROM epidemiology_landed)
  WHERE date IS NOT NULL AND location_key IS NOT NULL AND new_confirmed IS NOT NULL GROUP BY ALL),
known AS (
  SELECT date, location_key, files.landed_on, arg_max(value, held.landed_on) AS value,
         arg_max(value, held.landed_on) FILTER (WHERE held.landed_on < files.landed_on) AS before
  FROM held JOIN files ON held.landed_on <= files.landed_on GROUP BY ALL)
SELECT date, landed_on, count(*) AS places, sum(value) AS confirmed, count(*) FILTER (WHERE before IS NULL) AS added_places,
       count(*) FILTER (WHERE value != before) AS revised_places
FROM known GROUP BY ALL
"""

# --- checks, comparisons and repairs -----------------------------------------------------


def _merge_effects(position: int, name: str, target: str, source: str, keys) -> str:
    on = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in keys)
    same = " AND ".join(f"o.{_q(k)} = s.{_q(k)}" for k in keys)
    null_key = " OR ".join(f"{_q(k)} IS NULL" for k in keys)
    return (
        f"SELECT {position} AS position, '{name}' AS table_name, "
        f"(SELECT count(*) FROM {target} t WHERE EXISTS (SELECT 1 FROM {source} s WHERE {on})) AS updated_rows, "
        f"(SELECT count(*) FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {on})) AS inserted_rows, "
        f"(SELECT count(*) FROM {source} WHERE {null_key}) AS null_key_rows, "
        f"(SELECT count(*) FROM {source} s WHERE EXISTS (SELECT 1 FROM {target} t WHERE {on}) "
        f"AND (SELECT count(*) FROM {source} o WHERE {same}) > 1) AS blocking_rows"
    )


_EFFECTS = [_merge_effects(i, name, f"raw_{name}", f"new_{name}", FEEDS[name].keys) for i, name in enumerate(UPSERT_ORDER)]
_EFFECTS.append(_merge_effects(len(_EFFECTS), "wide", "w_all", "b_all", ("date", "location_key")))
PREFLIGHT_OF_DAILY_RUN = _with([f"effects AS ({' UNION ALL '.join(_EFFECTS)})"]) + """
SELECT table_name, updated_rows, inserted_rows, null_key_rows, blocking_rows,
       CASE WHEN max(blocking_rows > 0) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'not reached'
            WHEN blocking_rows > 0 THEN 'fails' ELSE 'runs' END AS verdict
FROM effects
"""

_REBUILT = [
    f"rebuilt_profile AS ({_profile(_AFTER_ONE_RUN['demographics'], _AFTER_ONE_RUN['health'])})",
    "rebuilt AS ("
    + _wide(*(_AFTER_ONE_RUN[spec.name] for spec in FACTS), "rebuilt_profile", "inner")
    + ")",
]
WIDE_DIFFERENCES = _with(_ONE_RUN + _REBUILT + _wide_merges(1)) + f""",
m AS (SELECT {_cols(wide_columns())} FROM wm1), r AS (SELECT {_cols(wide_columns())} FROM rebuilt),
pairs AS (SELECT location_key, date FROM (FROM m EXCEPT ALL FROM r) UNION SELECT location_key, date FROM (FROM r EXCEPT ALL FROM m)),
counted AS (SELECT location_key, date, (SELECT count(*) FROM m WHERE m.location_key = p.location_key AND m.date = p.date) AS merged_rows,
                   (SELECT count(*) FROM r WHERE r.location_key = p.location_key AND r.date = p.date) AS rebuilt_rows FROM pairs p)
SELECT *, CASE WHEN rebuilt_rows = 0 THEN 'only_merged' WHEN merged_rows = 0 THEN 'only_rebuilt' ELSE 'changed' END AS finding FROM counted
"""

_TRACKED = [
    f"tracked_{spec.name} AS (SELECT *, true AS loaded, {_q(spec.first_value)} AS loaded_value FROM raw_{spec.name})" for spec in FACTS + PROFILES
]
_TRACKED_RUN, _AFTER_TRACKED_RUN = _raw_upserts(1, "tracked", ("loaded", "loaded_value"))
REVISIONS_OF_DAILY_LOAD = _with(_TRACKED + _TRACKED_RUN) + "\n" + " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, count(*) FILTER (WHERE loaded) AS kept_rows, count(*) FILTER (WHERE loaded IS NULL) AS inserted_rows, "
    f"count(*) FILTER (WHERE loaded AND {_q(spec.first_value)} IS DISTINCT FROM loaded_value) AS revised_rows FROM {_AFTER_TRACKED_RUN[spec.name]}"
    for spec in FACTS + PROFILES
)


def _layers(moment: str, raw: dict[str, str], wide: str, serving: str) -> str:
    """The report of all eight tables at one moment."""
    parts = [f"SELECT table_name, '{moment}' AS moment, row_count, value_sum FROM ({_report(raw)})"]
    for name, rows in (("wide", wide), ("serving", serving)):
        parts.append(
            f"SELECT '{name}', '{moment}', count(*), CAST(sum(CAST(new_confirmed AS DECIMAL(38,0))) AS DOUBLE) FROM {rows}"
        )
    return " UNION ALL ".join(parts)


_FULL = {spec.name: f"raw_{spec.name}" for spec in FACTS + PROFILES}
_DAILY_RUN = _with(
    _ONE_RUN
    + _wide_merges(1, after_raw_failure=_RAW_FAILED)
    + [f"served AS (SELECT new_confirmed FROM w_all UNION ALL SELECT new_confirmed FROM wm1 WHERE {_DAY} AND NOT (SELECT b FROM wm1_bad))"]
)
INTERRUPTED_FULL_REFRESH = _DAILY_RUN + "\n" + " UNION ALL ".join(
    [_layers(moment, _AFTER_ONE_RUN, "wm1", "served") for moment in ("before", "stopped")] + [_layers("rerun", _FULL, "w_all", "w_all")]
)
RECOVERED_DAILY_RUN = _DAILY_RUN + "\n" + " UNION ALL ".join(
    [_layers(moment, _FULL, "w_all", "w_all") for moment in ("before", "undone")]
    + [_layers("stopped", _AFTER_ONE_RUN, "w_all", "w_all"), _layers("rerun", _AFTER_ONE_RUN, "wm1", "served")]
)

SERVING_DIFFERENCES = _with(_wide_merges(1)) + f""",
w AS (SELECT {_cols(wide_columns())} FROM wm1),
s AS (SELECT {_cols(wide_columns())} FROM w_all UNION ALL FROM w WHERE {_DAY} UNION ALL FROM w WHERE {_DAY}),
days AS (SELECT date FROM (FROM s EXCEPT ALL FROM w) UNION SELECT date FROM (FROM w EXCEPT ALL FROM s)),
other AS (SELECT date FROM (FROM s EXCEPT FROM w) UNION SELECT date FROM (FROM w EXCEPT FROM s)),
counted AS (SELECT date, (SELECT count(*) FROM s WHERE s.date = days.date) AS serving_rows, (SELECT count(*) FROM w WHERE w.date = days.date) AS wide_rows FROM days)
SELECT *, CASE WHEN serving_rows = 0 THEN 'unsent' WHEN date IN (FROM other) THEN 'revised' ELSE 'repeated' END AS finding FROM counted
"""

# Job name -> SQL computing its expected result.
_BY_JOB = {
    "cast_date": PARSED_EPIDEMIOLOGY,
    "distinct_rows": DISTINCT_DEMOGRAPHICS,
    "join_dimensions_full": LOCATION_PROFILE,
    "join_optional_fact": CASES_WITH_HOSPITAL_LOAD,
    "join_required_fact": CASES_WITH_MOBILITY,
    "join_profile_inner": CASES_WITH_PROFILE,
    "join_profile_left": CASES_WITH_OPTIONAL_PROFILE,
    "denormalize_full": WIDE_TABLE,
    "denormalize_batch": BATCH_BUFFER,
    "distinct_row_count": BATCH_DISTINCT_ROWS,
    "bronze_full_load": RAW_FULL_LOAD_REPORT,
    "silver_full_build": WIDE_TABLE,
    "bronze_incremental_load": RAW_DAILY_LOAD_REPORT,
    "silver_incremental_merge": WIDE_AFTER_MERGE,
    "publish_full": WIDE_TABLE,
    "publish_daily": SERVING_AFTER_DAILY_APPEND,
    "full_refresh": WIDE_TABLE,
    "daily_refresh": SERVING_AFTER_DAILY_RUN,
    "wide_record_count": WIDE_RECORD_COUNT,
    "csv_ingest": CSV_EPIDEMIOLOGY,
    "table_overwrite": PARSED_MOBILITY,
    "partitioned_overwrite": BATCH_BUFFER,
    "buffer_promote": BATCH_BUFFER,
    "register_table": WIDE_TABLE,
    "compact_and_cluster": WIDE_TABLE,
    "filter_previous_day": WIDE_PREVIOUS_DAY,
    "filter_recent_days": WIDE_RECENT_DAYS,
    "project_by_header": BATCH_VACCINATIONS,
    "table_scan": WIDE_TABLE,
    "incremental_replay": RAW_DAILY_LOAD_REPLAYED_REPORT,
    "silver_merge_replay": WIDE_AFTER_MERGE_REPLAYED,
    "publish_daily_replay": SERVING_AFTER_DAILY_APPEND_REPLAYED,
    "silver_rebuild_from_bronze": WIDE_REBUILT_AFTER_DAILY_LOAD,
    "publish_backfill": SERVING_AFTER_BACKFILL,
    "stream_upsert_epidemiology": UPSERTED_EPIDEMIOLOGY,
    "upsert_epidemiology": UPSERTED_EPIDEMIOLOGY,
    "upsert_hospitalizations": UPSERTED_HOSPITALIZATIONS,
    "upsert_mobility": UPSERTED_MOBILITY,
    "upsert_vaccinations": UPSERTED_VACCINATIONS,
    "upsert_demographics": UPSERTED_DEMOGRAPHICS,
    "upsert_health": UPSERTED_HEALTH,
    "weekly_situation": WEEKLY_SITUATION,
    "mobility_case_lag": MOBILITY_CASE_LAG,
    "outbreak_waves": OUTBREAK_WAVES,
    "reporting_delay": REPORTING_DELAY,
}


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over the feeds registered as views under their names."""
    return dict(_BY_JOB)
