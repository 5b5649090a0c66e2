"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant answers one named query from the raw tables registered as
views ``care_measures`` and ``measure_releases``. The SQL is written
independently of the Spark plans (window functions and plain joins where the
Spark side uses partial aggregation and histogram ranks), so agreement
between the two is a real check. DuckDB specifics: ``trim(x, ' ')`` removes
only ASCII spaces, like Spark's ``trim``; strings compare by code point.
"""

from __future__ import annotations

_ED = "condition = 'Emergency Department'"

_CLEAN = "nullif(trim({c}, ' '), '')"

_SRC = [
    "facility_id", "facility_name", "address", "city_town", "state", "zip_code", "county_parish",
    "telephone_number", "condition", "measure_id", "measure_name", "score", "sample", "footnote",
    "start_date", "end_date",
]
_ATTRS = _SRC[1:8]


def _clean_cols(prefix: str = "") -> str:
    return ", ".join(f"{_CLEAN.format(c=prefix + c)} AS {c}" for c in _SRC)


def _order(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


_PLAIN = r"regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?')"
_MDY = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE END"
_AVAIL = "({c} IS NOT NULL AND {c} NOT IN ('', 'Not Available', 'N/A'))"
_MIN_IDS = "('OP_18a', 'OP_18b', 'OP_18c', 'OP_18d')"

# Landing: ED rows, trimmed, blanks NULL; ``land`` keeps rows with both ids.
_LANDING_CTE = f"""
ed_raw AS (SELECT * FROM care_measures WHERE {_ED}),
ed_clean AS (SELECT {_clean_cols()}, {", ".join(f"{c} AS raw_{c}" for c in _ATTRS)} FROM ed_raw),
land AS (SELECT * FROM ed_clean WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL),
land_fac AS (
  SELECT {", ".join(["facility_id", *_ATTRS])} FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY {_order(["raw_" + c for c in _ATTRS] + _ATTRS)}) AS rn
    FROM land) WHERE rn = 1)
"""

# Strict curated tables.
_CURATED_CTE = _LANDING_CTE + f""",
grain_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, measure_id, start_date, end_date
                                 ORDER BY {_order(["measure_name", "score", "sample", "footnote"])}) AS rn
    FROM land) WHERE rn = 1),
typed AS (
  SELECT facility_id, measure_id, measure_name,
         {_MDY.format(c="start_date")} AS start_date,
         {_MDY.format(c="end_date")} AS end_date,
         CASE WHEN measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND {_PLAIN.format(c="score")}
              THEN score::DOUBLE END AS score_numeric,
         score AS score_raw,
         {_AVAIL.format(c="score")} AS score_available,
         sample AS sample_size, footnote,
         (measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND NOT coalesce({_PLAIN.format(c="score")}, false)) AS bad_minutes
  FROM grain_kept),
cur_m AS (
  SELECT facility_id, measure_id, measure_name, start_date, end_date, score_numeric, score_raw,
         score_available, sample_size, footnote
  FROM typed WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND NOT bad_minutes),
cur_h AS (
  SELECT facility_id, trim(facility_name, ' ') AS facility_name, address, city_town AS city,
         upper(trim(state, ' ')) AS state, lpad(trim(zip_code, ' '), 5, '0') AS zip_code,
         coalesce(county_parish, 'UNKNOWN') AS county, coalesce(telephone_number, 'UNKNOWN') AS telephone_number
  FROM land_fac)
"""

# From curated measures and facilities to the mart.
_MART_STEPS = """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, measure_id ORDER BY end_date DESC, start_date DESC) AS rn
    FROM MEASURE_ROWS) WHERE rn = 1),
piv AS (
  SELECT facility_id,
    max(CASE WHEN measure_id = 'EDV' THEN score_raw END) AS ed_volume,
    max(CASE WHEN measure_id = 'OP_18a' THEN score_numeric END) AS op_18a_minutes,
    max(CASE WHEN measure_id = 'OP_18b' THEN score_numeric END) AS op_18b_minutes,
    max(CASE WHEN measure_id = 'OP_18c' THEN score_numeric END) AS op_18c_minutes,
    max(CASE WHEN measure_id = 'OP_18d' THEN score_numeric END) AS op_18d_minutes,
    max(CASE WHEN measure_id = 'OP_22' AND regexp_full_match(score_raw, '[+-]?[0-9]+(\\.[0-9]+)?') THEN score_raw::DOUBLE END) AS op_22_pct,
    max(CASE WHEN measure_id = 'OP_23' AND regexp_full_match(score_raw, '[+-]?[0-9]+(\\.[0-9]+)?') THEN score_raw::DOUBLE END) AS op_23_pct
  FROM latest GROUP BY facility_id),
wide AS (SELECT h.*, p.ed_volume, p.op_18a_minutes, p.op_18b_minutes, p.op_18c_minutes, p.op_18d_minutes,
                p.op_22_pct, p.op_23_pct
         FROM FACILITY_ROWS h LEFT JOIN piv p USING (facility_id)),
mart AS (
  SELECT w.*,
    CASE WHEN op_18b_minutes IS NOT NULL THEN
      (SELECT 1 + count(*) FROM wide x WHERE x.op_18b_minutes > w.op_18b_minutes) END::BIGINT AS national_rank,
    CASE WHEN op_18b_minutes IS NOT NULL THEN
      (SELECT 1 + count(*) FROM wide x WHERE x.op_18b_minutes > w.op_18b_minutes
                                      AND x.state IS NOT DISTINCT FROM w.state) END::BIGINT AS state_rank
  FROM wide w)
"""

_MART_CTE = _CURATED_CTE + _MART_STEPS.replace("MEASURE_ROWS", "cur_m").replace("FACILITY_ROWS", "cur_h")


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


FILTER_CONDITION_SQL = f"SELECT * FROM care_measures WHERE {_ED}"

EXTRACT_MEASURES_SQL = (
    "SELECT facility_id, condition, measure_id, measure_name, score, sample, footnote, start_date, end_date "
    f"FROM care_measures WHERE {_ED}"
)

EXTRACT_FACILITIES_SQL = f"""
SELECT {", ".join(_SRC[:8])} FROM (
  SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY {_order(_ATTRS)}) AS rn
  FROM care_measures WHERE {_ED}) WHERE rn = 1
"""

RENAME_COLUMNS_SQL = (
    "SELECT facility_id, measure_id, measure_name, start_date, end_date, score AS score_raw, "
    f"sample AS sample_size, footnote FROM care_measures WHERE {_ED}"
)

TRIM_TEXT_SQL = "SELECT DISTINCT facility_name AS raw_value, trim(facility_name, ' ') AS trimmed FROM care_measures WHERE facility_name IS NOT NULL"

NORMALIZE_CODE_SQL = "SELECT DISTINCT state AS raw_value, upper(trim(state, ' ')) AS code FROM care_measures WHERE state IS NOT NULL"

PAD_ZIP_SQL = "SELECT DISTINCT zip_code AS raw_value, lpad(trim(zip_code, ' '), 5, '0') AS zip5 FROM care_measures WHERE zip_code IS NOT NULL"

FILL_DEFAULTS_SQL = """
SELECT DISTINCT 'county_parish' AS column_name, county_parish AS raw_value, coalesce(county_parish, 'UNKNOWN') AS filled FROM care_measures
UNION ALL
SELECT DISTINCT 'telephone_number', telephone_number, coalesce(telephone_number, 'UNKNOWN') FROM care_measures
"""

PARSE_SCORE_SQL = f"""
SELECT measure_id, score,
  CASE WHEN measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND {_PLAIN.format(c="score")} THEN score::DOUBLE END AS score_numeric,
  coalesce(measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND NOT coalesce({_PLAIN.format(c="score")}, false), false) AS parse_error
FROM (SELECT DISTINCT measure_id, score FROM care_measures)
"""

FLAG_AVAILABLE_SQL = f"SELECT score, {_AVAIL.format(c='score')} AS score_available FROM (SELECT DISTINCT score FROM care_measures)"

PARSE_PERIOD_DATES_SQL = f"""
SELECT raw_value, {_MDY.format(c="raw_value")} AS parsed, {_MDY.format(c="raw_value")} IS NOT NULL AS valid
FROM (SELECT start_date AS raw_value FROM care_measures UNION SELECT end_date FROM care_measures)
WHERE raw_value IS NOT NULL
"""

NORMALIZE_BLANKS_SQL = f"SELECT {_clean_cols()} FROM care_measures WHERE {_ED}"

DEDUP_BY_KEY_SQL = f"""
SELECT {", ".join(_SRC)} FROM (
  SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY {_order(_SRC[1:])}) AS rn FROM care_measures)
WHERE rn = 1
"""

_GRAIN_OTHERS = [c for c in _SRC if c not in ("facility_id", "measure_id", "start_date", "end_date")]

DEDUP_BY_GRAIN_SQL = f"""
SELECT {", ".join(_SRC)} FROM (
  SELECT *, row_number() OVER (PARTITION BY facility_id, measure_id, start_date, end_date
                               ORDER BY {_order(_GRAIN_OTHERS)}) AS rn FROM care_measures)
WHERE rn = 1
"""

STANDARDIZE_FACILITIES_SQL = _with(_CURATED_CTE, "SELECT * FROM cur_h")

STANDARDIZE_ED_EXTRACT_SQL = _with(_CURATED_CTE, "SELECT * FROM cur_m")

STANDARDIZE_MEASURES_SQL = _with(
    _CURATED_CTE,
    "SELECT facility_id, measure_id, measure_name, start_date, end_date, "
    "CASE WHEN bad_minutes THEN NULL ELSE score_numeric END AS score_numeric, score_raw, score_available, "
    "sample_size, footnote FROM typed",
)

INGEST_ED_EXTRACT_SQL = _with(
    _LANDING_CTE,
    "SELECT facility_id, condition, measure_id, measure_name, score, sample, footnote, start_date, end_date FROM land",
)

STAGING_VIEWS_SQL = STANDARDIZE_ED_EXTRACT_SQL

DIM_HOSPITAL_SQL = STANDARDIZE_FACILITIES_SQL

DIM_MEASURE_SQL = _with(
    _CURATED_CTE,
    """
SELECT measure_id, min(measure_name) AS measure_name,
  CASE measure_id WHEN 'EDV' THEN 'Volume' WHEN 'OP_18a' THEN 'Time-Based (Minutes)'
    WHEN 'OP_18b' THEN 'Time-Based (Minutes)' WHEN 'OP_18c' THEN 'Time-Based (Minutes)'
    WHEN 'OP_18d' THEN 'Time-Based (Minutes)' WHEN 'OP_22' THEN 'Rate' WHEN 'OP_23' THEN 'Process Compliance' END
    AS measure_category
FROM cur_m GROUP BY measure_id
""",
)

DIM_DATE_SQL = _with(
    _CURATED_CTE,
    """
SELECT DISTINCT start_date, end_date,
  (year(end_date) * 10000 + month(end_date) * 100 + day(end_date))::BIGINT AS date_key
FROM cur_m
""",
)

FACT_MEASURES_SQL = "WITH " + (
    _CURATED_CTE.strip()
    + """,
dd AS (SELECT DISTINCT start_date, end_date,
  (year(end_date) * 10000 + month(end_date) * 100 + day(end_date))::BIGINT AS date_key FROM cur_m)
SELECT m.facility_id, m.measure_id, m.start_date, m.end_date, d.date_key, m.score_numeric, m.score_raw,
       m.score_available, m.sample_size, m.footnote
FROM cur_m m JOIN dd d USING (start_date, end_date)
"""
)

PIVOT_MEASURES_SQL = _with(_MART_CTE, "SELECT * FROM piv")

CONTROL_TOWER_MART_SQL = _with(_MART_CTE, "SELECT * FROM mart")

BUILD_STAR_SCHEMA_SQL = CONTROL_TOWER_MART_SQL

REFRESH_CONTROL_TOWER_SQL = CONTROL_TOWER_MART_SQL

RANK_NATIONAL_SQL = _with(
    _MART_CTE,
    """
SELECT p.facility_id, p.op_18b_minutes,
  CASE WHEN p.op_18b_minutes IS NOT NULL THEN
    (SELECT 1 + count(*) FROM piv x WHERE x.op_18b_minutes > p.op_18b_minutes) END::BIGINT AS national_rank
FROM piv p
""",
)

RANK_IN_STATE_SQL = "WITH " + _MART_CTE.strip() + """,
ps AS (SELECT p.facility_id, h.state, p.op_18b_minutes FROM piv p LEFT JOIN cur_h h USING (facility_id))
SELECT facility_id, state, op_18b_minutes,
  CASE WHEN op_18b_minutes IS NOT NULL THEN
    (SELECT 1 + count(*) FROM ps x WHERE x.op_18b_minutes > ps.op_18b_minutes
                                    AND x.state IS NOT DISTINCT FROM ps.state) END::BIGINT AS state_rank
FROM ps
"""

KPI_ED_TIME_SQL = _with(
    _MART_CTE,
    """
SELECT facility_id, state, op_18b_minutes AS minutes,
  (SELECT avg(op_18b_minutes) FROM mart) AS national_avg_minutes,
  op_18b_minutes - (SELECT avg(op_18b_minutes) FROM mart) AS diff_minutes
FROM mart WHERE op_18b_minutes IS NOT NULL
""",
)

KPI_TRANSFER_DELAY_SQL = _with(
    _MART_CTE, "SELECT count(op_18d_minutes)::BIGINT AS facilities, avg(op_18d_minutes) AS avg_minutes FROM mart"
)

KPI_PSYCHIATRIC_DELAY_SQL = _with(
    _MART_CTE, "SELECT count(op_18c_minutes)::BIGINT AS facilities, avg(op_18c_minutes) AS avg_minutes FROM mart"
)

KPI_LEFT_BEFORE_SEEN_SQL = _with(
    _MART_CTE, "SELECT count(op_22_pct)::BIGINT AS facilities, avg(op_22_pct) AS avg_pct FROM mart"
)

TOP_BOTTLENECKS_SQL = _with(
    _MART_CTE,
    """
SELECT 'NATIONAL' AS scope, facility_id, facility_name, op_18b_minutes AS minutes, national_rank AS rank
FROM mart WHERE national_rank <= 10
UNION ALL
SELECT state, facility_id, facility_name, op_18b_minutes, state_rank
FROM mart WHERE state IS NOT NULL AND state_rank <= 10
""",
)

STATE_COMPARISON_SQL = "WITH " + _MART_CTE.strip() + """,
st AS (SELECT state, count(*)::BIGINT AS facilities, avg(op_18b_minutes) AS avg_minutes,
              median(op_18b_minutes)::DOUBLE AS median_minutes, max(op_18b_minutes)::DOUBLE AS max_minutes
       FROM mart WHERE op_18b_minutes IS NOT NULL GROUP BY state)
SELECT st.*, (SELECT 1 + count(*) FROM st x WHERE x.median_minutes > st.median_minutes)::BIGINT AS state_order
FROM st
"""

VOLUME_MIX_SQL = _with(
    _MART_CTE,
    """
SELECT ed_volume AS band, count(*)::BIGINT AS facilities,
  count(*) / (SELECT count(*) FROM mart WHERE ed_volume IS NOT NULL) AS share
FROM mart WHERE ed_volume IS NOT NULL GROUP BY ed_volume
""",
)

NATIONAL_MEDIAN_SQL = _with(
    _MART_CTE,
    "SELECT count(op_18b_minutes)::BIGINT AS facilities, median(op_18b_minutes)::DOUBLE AS median_minutes FROM mart",
)

MEASURE_COVERAGE_SQL = _with(
    _CURATED_CTE,
    """
SELECT measure_id, start_date, end_date, count(*)::BIGINT AS facilities,
  count(*) FILTER (WHERE score_available)::BIGINT AS available,
  (count(*) FILTER (WHERE score_available)) / count(*) AS available_share
FROM cur_m GROUP BY ALL
""",
)

FACILITY_TIME_TREND_SQL = _with(
    _CURATED_CTE,
    """
SELECT facility_id, measure_id, start_date, end_date, score_numeric AS minutes,
  lag(score_numeric) OVER w AS previous_minutes,
  score_numeric - lag(score_numeric) OVER w AS change_minutes
FROM cur_m WHERE measure_id IN ('OP_18a', 'OP_18b', 'OP_18c', 'OP_18d')
WINDOW w AS (PARTITION BY facility_id, measure_id ORDER BY end_date, start_date)
""",
)

STATE_PERIOD_TREND_SQL = _with(
    _CURATED_CTE,
    """
SELECT h.state, m.start_date, m.end_date, count(*)::BIGINT AS facilities,
  median(m.score_numeric)::DOUBLE AS median_minutes, avg(m.score_numeric) AS avg_minutes
FROM cur_m m LEFT JOIN cur_h h USING (facility_id)
WHERE m.measure_id = 'OP_18b' AND m.score_numeric IS NOT NULL
GROUP BY ALL
""",
)

FOOTNOTE_FREQUENCY_SQL = "WITH " + _CURATED_CTE.strip() + """,
numbered AS (SELECT row_number() OVER () AS rid, facility_id, footnote FROM cur_m WHERE footnote IS NOT NULL),
codes AS (SELECT DISTINCT rid, facility_id, code FROM (
    SELECT rid, facility_id, trim(unnest(string_split(footnote, ',')), ' ') AS code FROM numbered)
    WHERE code <> '')
SELECT code, count(*)::BIGINT AS rows, count(DISTINCT facility_id)::BIGINT AS facilities FROM codes GROUP BY code
"""

CONFLICTING_FACILITY_ATTRIBUTES_SQL = f"""
WITH e AS (SELECT {", ".join(_CLEAN.format(c=c) + " AS " + c for c in ["facility_id", *_ATTRS])}
           FROM care_measures WHERE {_ED}),
f AS (SELECT * FROM e WHERE facility_id IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT facility_id, '{c}' AS attribute, {c} AS v FROM f" for c in _ATTRS)}),
d AS (SELECT facility_id, attribute, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS distinct_values
      FROM long GROUP BY ALL),
r AS (SELECT facility_id, count(*) AS rows FROM f GROUP BY facility_id)
SELECT d.facility_id, d.attribute, d.distinct_values::BIGINT AS distinct_values, r.rows::BIGINT AS rows
FROM d JOIN r USING (facility_id) WHERE d.distinct_values > 1
"""

CONFLICTING_SCORES_SQL = _with(
    _LANDING_CTE,
    """
SELECT facility_id, measure_id, start_date, end_date, count(*)::BIGINT AS rows,
  (count(DISTINCT score) + max(CASE WHEN score IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_scores,
  min(score) AS min_score, max(score) AS max_score
FROM land GROUP BY facility_id, measure_id, start_date, end_date
HAVING count(DISTINCT score) + max(CASE WHEN score IS NULL THEN 1 ELSE 0 END) > 1
""",
)

QUARANTINE_REPORT_SQL = "WITH " + _CURATED_CTE.strip() + """,
reasons AS (
  SELECT CASE WHEN facility_id IS NULL THEN 'null_facility_id' ELSE 'null_measure_id' END AS reason
  FROM ed_clean WHERE facility_id IS NULL OR measure_id IS NULL
  UNION ALL
  SELECT CASE WHEN start_date IS NULL THEN 'bad_start_date' WHEN end_date IS NULL THEN 'bad_end_date'
              ELSE 'bad_minutes' END
  FROM typed WHERE start_date IS NULL OR end_date IS NULL OR bad_minutes),
names(reason) AS (VALUES ('null_facility_id'), ('null_measure_id'), ('bad_start_date'), ('bad_end_date'), ('bad_minutes'))
SELECT n.reason, (SELECT count(*) FROM reasons r WHERE r.reason = n.reason)::BIGINT AS rows FROM names n
"""

STAGE_ROW_COUNTS_SQL = "WITH " + _CURATED_CTE.strip() + """
SELECT 'source' AS stage, (SELECT count(*) FROM care_measures)::BIGINT AS row_count, 16::BIGINT AS column_count
UNION ALL SELECT 'ed_filtered', (SELECT count(*) FROM ed_raw), 16
UNION ALL SELECT 'facility_reference', (SELECT count(*) FROM land_fac), 8
UNION ALL SELECT 'measure_extract', (SELECT count(*) FROM land), 9
UNION ALL SELECT 'hospital_standardized', (SELECT count(*) FROM cur_h), 8
UNION ALL SELECT 'ed_throughput_standardized', (SELECT count(*) FROM cur_m), 10
"""

CHECK_NOT_EMPTY_SQL = "WITH " + _CURATED_CTE.strip() + """,
c AS (
  SELECT 'hospital_reference' AS extract_name, (SELECT count(*) FROM land_fac)::BIGINT AS row_count
  UNION ALL SELECT 'ed_throughput_extract', (SELECT count(*) FROM land)
  UNION ALL SELECT 'hospital_standardized', (SELECT count(*) FROM cur_h)
  UNION ALL SELECT 'ed_throughput_standardized', (SELECT count(*) FROM cur_m))
SELECT extract_name, row_count, row_count > 0 AS passed FROM c
"""

CHECK_NULL_KEYS_SQL = "WITH " + _LANDING_CTE.strip() + """
SELECT 'hospital_reference' AS extract_name, 'facility_id' AS column_name,
  least((SELECT count(*) FROM ed_clean WHERE facility_id IS NULL), 1)::BIGINT AS null_count
UNION ALL SELECT 'ed_throughput_extract', 'facility_id', (SELECT count(*) FROM ed_clean WHERE facility_id IS NULL)
UNION ALL SELECT 'ed_throughput_extract', 'measure_id', (SELECT count(*) FROM ed_clean WHERE measure_id IS NULL)
"""

CHECK_DUPLICATE_KEYS_SQL = "WITH " + _CURATED_CTE.strip() + """,
b AS (SELECT count(*) AS n FROM land GROUP BY facility_id, measure_id, start_date, end_date),
a AS (SELECT count(*) AS n FROM cur_m GROUP BY facility_id, measure_id, start_date, end_date)
SELECT 'before_dedup' AS checked, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows FROM b
UNION ALL
SELECT 'ed_throughput_standardized', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1), 0) FROM a
"""

CHECK_COLUMN_CONSTRAINTS_SQL = "WITH " + _CURATED_CTE.strip() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n}::BIGINT AS max_chars, "
    f"{'count(*) FILTER (WHERE ' + c + ' IS NULL)' if nn else '0'}::BIGINT AS null_violations, "
    f"count(*) FILTER (WHERE length({c}) > {n})::BIGINT AS width_violations FROM {src}"
    for t, src, c, n, nn in [
        ("hospital_standardized", "cur_h", "facility_id", 10, True),
        ("hospital_standardized", "cur_h", "facility_name", 200, True),
        ("hospital_standardized", "cur_h", "address", 200, False),
        ("hospital_standardized", "cur_h", "city", 100, False),
        ("hospital_standardized", "cur_h", "state", 2, False),
        ("hospital_standardized", "cur_h", "zip_code", 10, False),
        ("hospital_standardized", "cur_h", "county", 100, False),
        ("hospital_standardized", "cur_h", "telephone_number", 20, False),
        ("ed_throughput_standardized", "cur_m", "facility_id", 10, True),
        ("ed_throughput_standardized", "cur_m", "measure_id", 50, True),
        ("ed_throughput_standardized", "cur_m", "measure_name", 500, False),
        ("ed_throughput_standardized", "cur_m", "score_raw", 50, False),
        ("ed_throughput_standardized", "cur_m", "sample_size", 50, False),
        ("ed_throughput_standardized", "cur_m", "footnote", 10, False),
    ]
)

MISSING_ED_MEASURES_SQL = "WITH " + _MART_CTE.strip() + """,
ids(measure_id) AS (VALUES ('EDV'), ('OP_18a'), ('OP_18b'), ('OP_18c'), ('OP_18d'), ('OP_22'), ('OP_23')),
grid AS (SELECT h.facility_id, i.measure_id, coalesce(l.score_available, false) AS reported
         FROM cur_h h CROSS JOIN ids i LEFT JOIN latest l ON l.facility_id = h.facility_id AND l.measure_id = i.measure_id)
SELECT facility_id, count(*) FILTER (WHERE reported)::BIGINT AS reported,
  coalesce(list_sort(list(measure_id) FILTER (WHERE NOT reported)), []::VARCHAR[]) AS missing
FROM grid GROUP BY facility_id
"""

# Release rows cleaned and typed like the base extract, with the feed columns.
_RELEASES_CTE = f"""
rel_clean AS (SELECT change_seq, release_id, published_at, received_at, {_clean_cols()}
              FROM measure_releases WHERE {_ED}),
rel_typed AS (
  SELECT change_seq, release_id, published_at, facility_id, measure_id, measure_name,
         {_MDY.format(c="start_date")} AS start_date, {_MDY.format(c="end_date")} AS end_date,
         CASE WHEN measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND {_PLAIN.format(c="score")}
              THEN score::DOUBLE END AS score_numeric,
         score AS score_raw, {_AVAIL.format(c="score")} AS score_available, sample AS sample_size, footnote,
         (measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND NOT coalesce({_PLAIN.format(c="score")}, false)) AS bad_minutes
  FROM rel_clean WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL),
rel_valid AS (SELECT * FROM rel_typed WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND NOT bad_minutes),
rel_win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, measure_id, start_date, end_date
                                   ORDER BY published_at DESC, change_seq DESC) AS rn FROM rel_valid) WHERE rn = 1),
rel_win_r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY release_id, facility_id, measure_id, start_date, end_date
                                   ORDER BY published_at DESC, change_seq DESC) AS rn FROM rel_valid) WHERE rn = 1)
"""

_CUR_COLS = (
    "facility_id, measure_id, measure_name, start_date, end_date, score_numeric, score_raw, "
    "score_available, sample_size, footnote"
)

MERGE_MEASURE_RELEASES_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + f"""
SELECT {_CUR_COLS}, release_id, published_at FROM rel_win
UNION ALL
SELECT {_CUR_COLS}, NULL::VARCHAR, NULL::TIMESTAMPTZ FROM cur_m b
WHERE NOT EXISTS (SELECT 1 FROM rel_win r WHERE r.facility_id = b.facility_id AND r.measure_id = b.measure_id
                  AND r.start_date = b.start_date AND r.end_date = b.end_date)
"""

_ATTRIBUTES = ["facility_name", "address", "city", "state", "zip_code", "county", "telephone_number"]

# Facilities take all attributes from the newest release row that names them.
UPDATE_CONTROL_TOWER_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + f""",
merged AS (
  SELECT {_CUR_COLS} FROM rel_win
  UNION ALL
  SELECT {_CUR_COLS} FROM cur_m b
  WHERE NOT EXISTS (SELECT 1 FROM rel_win r WHERE r.facility_id = b.facility_id AND r.measure_id = b.measure_id
                    AND r.start_date = b.start_date AND r.end_date = b.end_date)),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY published_at DESC, change_seq DESC) AS rn
                          FROM rel_clean WHERE facility_id IS NOT NULL) WHERE rn = 1),
facilities AS (
  SELECT facility_id, trim(facility_name, ' ') AS facility_name, address, city_town AS city,
         upper(trim(state, ' ')) AS state, lpad(trim(zip_code, ' '), 5, '0') AS zip_code,
         coalesce(county_parish, 'UNKNOWN') AS county, coalesce(telephone_number, 'UNKNOWN') AS telephone_number
  FROM newest
  UNION ALL SELECT * FROM cur_h WHERE facility_id NOT IN (SELECT facility_id FROM newest))
""" + _MART_STEPS.replace("MEASURE_ROWS", "merged").replace("FACILITY_ROWS", "facilities") + "SELECT * FROM mart"

# The mart as if the last release had never been sent.
WITHDRAW_RELEASE_SQL = UPDATE_CONTROL_TOWER_SQL.replace(
    "FROM measure_releases",
    "FROM (FROM measure_releases WHERE release_id < (SELECT max(release_id) FROM measure_releases))",
)

_MART_COLUMNS = ["facility_id", *_ATTRIBUTES, "ed_volume", "op_18a_minutes", "op_18b_minutes", "op_18c_minutes",
                 "op_18d_minutes", "op_22_pct", "op_23_pct", "national_rank", "state_rank"]

MART_CHANGE_REPORT_SQL = f"WITH b AS ({CONTROL_TOWER_MART_SQL}), a AS ({UPDATE_CONTROL_TOWER_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE b.{c} IS NULL AND a.{c} IS NOT NULL)::BIGINT AS added,
  count(*) FILTER (WHERE b.{c} IS NOT NULL AND a.{c} IS NULL)::BIGINT AS removed,
  count(*) FILTER (WHERE b.{c} <> a.{c})::BIGINT AS changed,
  count(*) FILTER (WHERE b.{c} IS NOT DISTINCT FROM a.{c})::BIGINT AS unchanged
FROM b FULL JOIN a ON a.facility_id = b.facility_id
""" for c in _MART_COLUMNS)

# Every release sees the base extract and all release rows up to its own.
KPI_HISTORY_BY_RELEASE_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + f""",
moments AS (SELECT DISTINCT release_id FROM measure_releases UNION ALL SELECT 'BASE'),
seen AS (
  SELECT m.release_id AS moment, 1 AS src, published_at, change_seq, {_CUR_COLS}
  FROM moments m JOIN rel_valid v ON m.release_id <> 'BASE' AND v.release_id <= m.release_id
  UNION ALL SELECT m.release_id, 0, NULL, NULL, {_CUR_COLS} FROM moments m CROSS JOIN cur_m),
newest AS (SELECT *, row_number() OVER (PARTITION BY moment, facility_id, measure_id
             ORDER BY end_date DESC, start_date DESC, src DESC, published_at DESC, change_seq DESC) AS rn FROM seen),
kept AS (SELECT moment, measure_id, CASE WHEN measure_id = 'OP_22' AND {_PLAIN.format(c="score_raw")} THEN score_raw::DOUBLE
                                         WHEN measure_id <> 'OP_22' THEN score_numeric END AS v FROM newest WHERE rn = 1)
SELECT m.release_id, count(v) FILTER (WHERE measure_id = 'OP_18b')::BIGINT AS facilities,
  median(v) FILTER (WHERE measure_id = 'OP_18b') AS median_minutes, avg(v) FILTER (WHERE measure_id = 'OP_18d') AS avg_transfer_minutes,
  avg(v) FILTER (WHERE measure_id = 'OP_18c') AS avg_psychiatric_minutes, avg(v) FILTER (WHERE measure_id = 'OP_22') AS avg_left_pct
FROM moments m LEFT JOIN kept k ON k.moment = m.release_id GROUP BY m.release_id
"""

STREAM_RELEASE_UPSERTS_SQL = MERGE_MEASURE_RELEASES_SQL

REPLACE_RELEASE_PERIODS_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + f"""
SELECT {_CUR_COLS}, release_id FROM rel_win
UNION ALL
SELECT {_CUR_COLS}, NULL::VARCHAR FROM cur_m b
WHERE NOT EXISTS (SELECT 1 FROM rel_win r WHERE r.start_date = b.start_date AND r.end_date = b.end_date)
"""

RELEASE_CHANGES_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + """
SELECT r.release_id,
  CASE WHEN b.facility_id IS NULL THEN 'new'
       WHEN r.measure_name IS DISTINCT FROM b.measure_name OR r.score_raw IS DISTINCT FROM b.score_raw
         OR r.sample_size IS DISTINCT FROM b.sample_size OR r.footnote IS DISTINCT FROM b.footnote THEN 'changed'
       ELSE 'same' END AS status,
  count(*)::BIGINT AS grains
FROM rel_win_r r LEFT JOIN cur_m b USING (facility_id, measure_id, start_date, end_date)
GROUP BY ALL
"""

REPLAY_RELEASES_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + """,
versions AS (
  SELECT facility_id, measure_id, start_date, end_date, measure_name, score_raw, sample_size, footnote,
         NULL::VARCHAR AS release_id FROM cur_m
  UNION ALL
  SELECT facility_id, measure_id, start_date, end_date, measure_name, score_raw, sample_size, footnote, release_id
  FROM rel_win_r),
cmp AS (
  SELECT release_id,
    CASE WHEN lag(1) OVER w IS NULL THEN 'inserted'
         WHEN measure_name IS DISTINCT FROM lag(measure_name) OVER w OR score_raw IS DISTINCT FROM lag(score_raw) OVER w
           OR sample_size IS DISTINCT FROM lag(sample_size) OVER w OR footnote IS DISTINCT FROM lag(footnote) OVER w
         THEN 'updated' ELSE 'unchanged' END AS status
  FROM versions
  WINDOW w AS (PARTITION BY facility_id, measure_id, start_date, end_date ORDER BY release_id ASC NULLS FIRST)),
per AS (
  SELECT release_id, count(*) FILTER (WHERE status = 'inserted')::BIGINT AS inserted,
         count(*) FILTER (WHERE status = 'updated')::BIGINT AS updated,
         count(*) FILTER (WHERE status = 'unchanged')::BIGINT AS unchanged
  FROM cmp WHERE release_id IS NOT NULL GROUP BY release_id)
SELECT release_id, inserted, updated, unchanged,
  ((SELECT count(*) FROM cur_m) + sum(inserted) OVER (ORDER BY release_id))::BIGINT AS rows_after
FROM per
"""

CHECK_REFERENTIAL_INTEGRITY_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + f""",
merged AS (
  SELECT {_CUR_COLS} FROM rel_win
  UNION ALL
  SELECT {_CUR_COLS} FROM cur_m b
  WHERE NOT EXISTS (SELECT 1 FROM rel_win r WHERE r.facility_id = b.facility_id AND r.measure_id = b.measure_id
                    AND r.start_date = b.start_date AND r.end_date = b.end_date)),
fo AS (SELECT facility_id FROM merged m WHERE NOT EXISTS (SELECT 1 FROM cur_h h WHERE h.facility_id = m.facility_id)),
mo AS (SELECT measure_id FROM merged m WHERE NOT EXISTS (SELECT 1 FROM cur_m d WHERE d.measure_id = m.measure_id)),
po AS (SELECT start_date, end_date FROM merged m
       WHERE NOT EXISTS (SELECT 1 FROM cur_m d WHERE d.start_date = m.start_date AND d.end_date = m.end_date))
SELECT 'facility' AS relationship, (SELECT count(*) FROM fo)::BIGINT AS orphan_rows,
       (SELECT count(*) FROM (SELECT DISTINCT facility_id FROM fo))::BIGINT AS orphan_keys
UNION ALL SELECT 'measure', (SELECT count(*) FROM mo), (SELECT count(*) FROM (SELECT DISTINCT measure_id FROM mo))
UNION ALL SELECT 'period', (SELECT count(*) FROM po), (SELECT count(*) FROM (SELECT DISTINCT start_date, end_date FROM po))
"""

FACILITY_ATTRIBUTE_HISTORY_SQL = f"""
WITH r AS (
  SELECT DISTINCT change_seq, published_at, {_CLEAN.format(c="facility_id")} AS facility_id,
    trim({_CLEAN.format(c="facility_name")}, ' ') AS facility_name, {_CLEAN.format(c="address")} AS address,
    {_CLEAN.format(c="city_town")} AS city, upper(trim({_CLEAN.format(c="state")}, ' ')) AS state,
    lpad(trim({_CLEAN.format(c="zip_code")}, ' '), 5, '0') AS zip_code,
    coalesce({_CLEAN.format(c="county_parish")}, 'UNKNOWN') AS county,
    coalesce({_CLEAN.format(c="telephone_number")}, 'UNKNOWN') AS telephone_number
  FROM measure_releases WHERE {_ED} AND {_CLEAN.format(c="facility_id")} IS NOT NULL),
f AS (
  SELECT *, (lag(change_seq) OVER w IS NULL OR
    row(facility_name, address, city, state, zip_code, county, telephone_number) IS DISTINCT FROM
    lag(row(facility_name, address, city, state, zip_code, county, telephone_number)) OVER w) AS starts
  FROM r WINDOW w AS (PARTITION BY facility_id ORDER BY published_at, change_seq)),
v AS (SELECT * FROM f WHERE starts)
SELECT facility_id, published_at AS valid_from,
  lead(published_at) OVER (PARTITION BY facility_id ORDER BY published_at, change_seq) AS valid_to,
  facility_name, address, city, state, zip_code, county, telephone_number
FROM v
"""

STANDARDIZE_ALL_CONDITIONS_SQL = f"""
WITH c AS (SELECT {_clean_cols()} FROM care_measures WHERE nullif(trim(condition, ' '), '') IS NOT NULL),
k AS (SELECT * FROM c WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY condition, facility_id, measure_id, start_date, end_date
                     ORDER BY {_order(["measure_name", "score", "sample", "footnote"])}) AS rn FROM k) WHERE rn = 1),
t AS (
  SELECT condition, facility_id, measure_id, measure_name,
         {_MDY.format(c="start_date")} AS start_date, {_MDY.format(c="end_date")} AS end_date,
         CASE WHEN measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND {_PLAIN.format(c="score")}
              THEN score::DOUBLE END AS score_numeric,
         score AS score_raw, {_AVAIL.format(c="score")} AS score_available, sample AS sample_size, footnote,
         (measure_id IN {_MIN_IDS} AND {_AVAIL.format(c="score")} AND NOT coalesce({_PLAIN.format(c="score")}, false)) AS bad_minutes
  FROM g)
SELECT condition, {_CUR_COLS} FROM t WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND NOT bad_minutes
"""

CONDITION_OVERVIEW_SQL = f"""
WITH s AS ({STANDARDIZE_ALL_CONDITIONS_SQL}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY condition, facility_id, measure_id
                     ORDER BY end_date DESC, start_date DESC) AS rn FROM s) WHERE rn = 1)
SELECT condition, measure_id, count(*)::BIGINT AS facilities,
  count(*) FILTER (WHERE score_available)::BIGINT AS available,
  (count(*) FILTER (WHERE score_available)) / count(*) AS available_share,
  median(CASE WHEN measure_id IN {_MIN_IDS} THEN score_numeric END)::DOUBLE AS median_minutes
FROM l GROUP BY ALL
"""

VALIDATE_EXTRACT_SQL = "WITH " + _CURATED_CTE.strip() + """,
hr AS (SELECT facility_id FROM ed_clean GROUP BY facility_id),
g AS (
  SELECT 'hospital_reference' AS extract_name, (SELECT count(*) FROM hr) AS n,
    (SELECT count(*) FROM hr WHERE facility_id IS NULL) AS n1, 0 AS n2, 0 AS n3, 0 AS n4, 0 AS dup
  UNION ALL
  SELECT 'ed_throughput_extract', (SELECT count(*) FROM ed_clean),
    (SELECT count(*) FROM ed_clean WHERE facility_id IS NULL), (SELECT count(*) FROM ed_clean WHERE measure_id IS NULL),
    0, 0, 0
  UNION ALL
  SELECT 'hospital_standardized', (SELECT count(*) FROM cur_h), (SELECT count(*) FROM cur_h WHERE facility_id IS NULL),
    0, 0, 0, (SELECT count(*) FROM (SELECT facility_id FROM cur_h GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'ed_throughput_standardized', (SELECT count(*) FROM cur_m),
    (SELECT count(*) FROM cur_m WHERE facility_id IS NULL), (SELECT count(*) FROM cur_m WHERE measure_id IS NULL),
    (SELECT count(*) FROM cur_m WHERE start_date IS NULL), (SELECT count(*) FROM cur_m WHERE end_date IS NULL),
    (SELECT count(*) FROM (SELECT 1 FROM cur_m GROUP BY facility_id, measure_id, start_date, end_date HAVING count(*) > 1)))
SELECT extract_name, n::BIGINT AS row_count,
  CASE WHEN n = 0 THEN 'empty'
       WHEN n1 > 0 THEN 'null_key:facility_id'
       WHEN n2 > 0 THEN CASE WHEN extract_name LIKE 'ed_%' THEN 'null_key:measure_id' END
       WHEN n3 > 0 THEN 'null_key:start_date'
       WHEN n4 > 0 THEN 'null_key:end_date'
       WHEN dup > 0 THEN 'duplicate_keys' END AS failure
FROM g
"""

TEST_STAR_SCHEMA_SQL = "WITH " + _MART_CTE.strip() + """,
dd AS (SELECT DISTINCT start_date, end_date,
  (year(end_date) * 10000 + month(end_date) * 100 + day(end_date))::BIGINT AS date_key FROM cur_m),
dm AS (SELECT DISTINCT measure_id FROM cur_m),
fact AS (SELECT m.*, d.date_key FROM cur_m m JOIN dd d USING (start_date, end_date))
SELECT 'unique' AS test_name, 'dim_hospital' AS table_name, 'facility_id' AS column_name,
  (SELECT count(*) FROM (SELECT facility_id FROM cur_h GROUP BY 1 HAVING count(*) > 1))::BIGINT AS failures
UNION ALL SELECT 'not_null', 'dim_hospital', 'facility_id', (SELECT count(*) FROM cur_h WHERE facility_id IS NULL)
UNION ALL SELECT 'unique', 'dim_measure', 'measure_id', (SELECT count(*) FROM (SELECT measure_id FROM dm GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'not_null', 'dim_measure', 'measure_id', (SELECT count(*) FROM dm WHERE measure_id IS NULL)
UNION ALL SELECT 'unique', 'dim_date', 'date_key', (SELECT count(*) FROM (SELECT date_key FROM dd GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'not_null', 'dim_date', 'date_key', (SELECT count(*) FROM dd WHERE date_key IS NULL)
UNION ALL SELECT 'unique', 'fct_ed_throughput', 'facility_id, measure_id, start_date, end_date',
  (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY facility_id, measure_id, start_date, end_date HAVING count(*) > 1))
UNION ALL SELECT 'relationships', 'fct_ed_throughput', 'facility_id',
  (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM cur_h h WHERE h.facility_id = f.facility_id))
UNION ALL SELECT 'relationships', 'fct_ed_throughput', 'measure_id',
  (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dm WHERE dm.measure_id = f.measure_id))
UNION ALL SELECT 'relationships', 'fct_ed_throughput', 'date_key',
  (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dd WHERE dd.date_key = f.date_key))
UNION ALL SELECT 'relationships', 'mart_ed_control_tower', 'facility_id',
  (SELECT count(*) FROM mart m WHERE NOT EXISTS (SELECT 1 FROM cur_h h WHERE h.facility_id = m.facility_id))
"""


FACILITY_SCORECARD_SQL = f"""
WITH s AS ({STANDARDIZE_ALL_CONDITIONS_SQL}),
h AS ({DIM_HOSPITAL_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY condition, facility_id, measure_id ORDER BY end_date DESC, start_date DESC) AS rn
      FROM s WHERE condition IN ('Emergency Department', 'Sepsis Care', 'Electronic Clinical Quality Measure')),
v AS (SELECT l.condition, l.facility_id, l.measure_id, h.state, l.end_date, l.score_raw::DOUBLE AS value
      FROM l LEFT JOIN h USING (facility_id) WHERE rn = 1 AND score_available AND {_PLAIN.format(c="score_raw")})
SELECT *, median(value) OVER (PARTITION BY condition, measure_id, state) AS state_median,
  median(value) OVER (PARTITION BY condition, measure_id) AS national_median
FROM v
"""

MEASURE_CORRELATIONS_SQL = f"""
WITH v AS ({FACILITY_SCORECARD_SQL}),
p AS (SELECT a.condition AS condition_a, a.measure_id AS measure_a, b.condition AS condition_b, b.measure_id AS measure_b, a.value AS x, b.value AS y
      FROM v a JOIN v b ON a.facility_id = b.facility_id AND (a.condition, a.measure_id) < (b.condition, b.measure_id)),
r AS (SELECT *, rank() OVER (PARTITION BY condition_a, measure_a, condition_b, measure_b ORDER BY x)
                + (count(*) OVER (PARTITION BY condition_a, measure_a, condition_b, measure_b, x) - 1) / 2 AS rx,
             rank() OVER (PARTITION BY condition_a, measure_a, condition_b, measure_b ORDER BY y)
                + (count(*) OVER (PARTITION BY condition_a, measure_a, condition_b, measure_b, y) - 1) / 2 AS ry FROM p)
SELECT condition_a, measure_a, condition_b, measure_b, count(*)::BIGINT AS facilities,
  CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS correlation
FROM r GROUP BY ALL HAVING count(*) >= 2
"""

RANK_SUSPICIOUS_SCORES_SQL = "WITH " + _CURATED_CTE.strip() + "," + _RELEASES_CTE + """,
usual AS (SELECT facility_id, measure_id, median(score_numeric) AS u FROM cur_m GROUP BY ALL),
d AS (SELECT release_id, facility_id, measure_id, start_date, end_date, score_numeric AS minutes, u AS usual_minutes,
        CASE WHEN u > 0 THEN abs(score_numeric - u) / u END AS deviation
      FROM rel_win_r LEFT JOIN usual USING (facility_id, measure_id) WHERE score_numeric IS NOT NULL)
SELECT *, CASE WHEN deviation IS NOT NULL THEN rank() OVER (PARTITION BY release_id ORDER BY deviation DESC NULLS LAST) END::BIGINT AS review_rank
FROM d
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result SQL can state."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and not name.startswith("_"):
            out[name[: -len("_SQL")].lower()] = value
    return out
