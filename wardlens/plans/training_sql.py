"""Expected-result SQL (DuckDB dialect) for the training-data jobs, used by the tests."""

from wardlens.functions.severity import SEVERITY_WEIGHTS
from wardlens.plans.analytics_sql import CLEAN_CTE

_ORDER = ("incident_ts, case_id NULLS LAST, incident_time NULLS FIRST, area NULLS FIRST, category NULLS FIRST, "
          "victim_gender NULLS FIRST, premises NULLS FIRST, area_risk_level NULLS FIRST, year NULLS FIRST, "
          "month NULLS FIRST, hour NULLS FIRST, day_of_week NULLS FIRST")

BASE_CTE = CLEAN_CTE + f""",
ordered AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) - 1 AS position FROM enriched),
base AS (SELECT *, CASE WHEN position < floor((SELECT count(*) FROM enriched) * CAST(0.8 AS DOUBLE))
                        THEN 'train' ELSE 'test' END AS split FROM ordered),
train AS (SELECT * FROM base WHERE split = 'train'),
slots AS (SELECT area, month, hour, day_of_week, count(*) AS slot_rows, count(case_id) AS slot_ids
          FROM train GROUP BY area, month, hour, day_of_week),
thr AS (SELECT quantile_cont(s.slot_ids, 0.6) AS threshold
        FROM train t JOIN slots s USING (area, month, hour, day_of_week)),
labelled AS (
    SELECT b.*, coalesce(s.slot_rows, 0) AS density,
           CAST(coalesce(s.slot_rows, 0) >= (SELECT threshold FROM thr) AS INTEGER) AS label
    FROM base b LEFT JOIN slots s USING (area, month, hour, day_of_week))"""

INCIDENT_INGEST_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM enriched"

CHRONOLOGICAL_SPLIT_SQL = "WITH " + BASE_CTE + " SELECT position, case_id, incident_ts, area, split FROM base"

SLOT_DENSITY_SQL = "WITH " + BASE_CTE + " SELECT s.*, (SELECT threshold FROM thr) AS threshold FROM slots s"

DENSITY_LABEL_SQL = "WITH " + BASE_CTE + " SELECT position, split, density, label FROM labelled"

_CODES = """codes AS (
    SELECT 'area' AS kind, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT area AS value FROM train)
    UNION ALL
    SELECT 'category', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
    FROM (SELECT DISTINCT category AS value FROM train))"""

ENCODE_CATEGORIES_SQL = "WITH " + BASE_CTE + ", " + _CODES + " SELECT * FROM codes"

AREA_FREQUENCY_SQL = "WITH " + BASE_CTE + """, tc AS (SELECT area, count(*) AS n FROM train GROUP BY area)
SELECT a.area, coalesce(tc.n, 0) AS train_count,
       coalesce(tc.n / (SELECT max(n) FROM tc), 0.3) AS frequency
FROM (SELECT DISTINCT area FROM base) a LEFT JOIN tc USING (area)"""

RECENCY_WEIGHT_SQL = "WITH " + BASE_CTE + """, ref AS (SELECT max(year) AS reference_year FROM train)
SELECT y.year, ref.reference_year,
       CASE WHEN y.year IS NULL THEN 1.0 ELSE exp(-0.35 * greatest(0, ref.reference_year - y.year)) END AS weight
FROM (SELECT DISTINCT year FROM base) y, ref"""

_TREND = """hist_{name} AS (
    SELECT area, year * 12 + month - 1 AS idx, count(*) AS n FROM {src} WHERE year IS NOT NULL
    GROUP BY area, year, month),
last3_{name} AS (
    SELECT area, count(*) AS months_used,
           max(CASE WHEN rk_asc = 1 THEN n END) AS f1,
           coalesce(max(CASE WHEN rk_asc = 2 THEN n END), 0) AS f2,
           coalesce(max(CASE WHEN rk_asc = 3 THEN n END), 0) AS f3,
           max(CASE WHEN rk = 1 THEN n END) AS last_n
    FROM (SELECT *, row_number() OVER (PARTITION BY area ORDER BY idx DESC) AS rk,
                 count(*) OVER (PARTITION BY area) AS cnt FROM hist_{name}) r,
         LATERAL (SELECT least(r.cnt, 3) - r.rk + 1 AS rk_asc)
    WHERE rk <= 3 GROUP BY area),
trend_{name} AS (
    SELECT k.area, k.year, k.month,
           CASE WHEN coalesce(h1.n, 0) + coalesce(h2.n, 0) + coalesce(h3.n, 0) > 0
                THEN [coalesce(h1.n, 0), coalesce(h2.n, 0), coalesce(h3.n, 0)]
                ELSE [coalesce(l.f1, 0), coalesce(l.f2, 0), coalesce(l.f3, 0)] END AS c
    FROM (SELECT DISTINCT area, year, month FROM {keys} WHERE year IS NOT NULL) k
    LEFT JOIN hist_{name} h1 ON h1.area = k.area AND h1.idx = k.year * 12 + k.month - 2
    LEFT JOIN hist_{name} h2 ON h2.area = k.area AND h2.idx = k.year * 12 + k.month - 3
    LEFT JOIN hist_{name} h3 ON h3.area = k.area AND h3.idx = k.year * 12 + k.month - 4
    LEFT JOIN last3_{name} l ON l.area = k.area),
score_{name} AS (
    SELECT area, year, month,
           CASE WHEN c[1] + c[2] + c[3] = 0 THEN 0.0
                ELSE least(greatest((c[1] - c[3]) / ((c[1] + c[2] + c[3]) / 3.0), -1.0), 1.0) END AS trend
    FROM trend_{name})"""

TREND_SCORE_SQL = "WITH " + CLEAN_CTE + ", " + _TREND.format(name="all", src="enriched", keys="enriched") + \
    " SELECT * FROM score_all"

_LATEST = """SELECT area, CAST(months_used AS INTEGER) AS months_used,
       CASE WHEN months_used < 2 THEN 0.0 ELSE least(greatest(raw, -1.0), 1.0) END AS trend_score,
       CASE WHEN months_used < 2 THEN 'Stable' WHEN raw > 0.08 THEN 'Increasing'
            WHEN raw < -0.08 THEN 'Decreasing' ELSE 'Stable' END AS trend_label
FROM (SELECT *, (last_n - f1) / (CASE WHEN months_used = 3 THEN (f1 + f2 + f3) / 3.0 ELSE (f1 + f2) / 2.0 END)
                  AS raw FROM last3_{name})"""

LATEST_TREND_SQL = "WITH " + CLEAN_CTE + ", " + _TREND.format(name="all", src="enriched", keys="enriched") + \
    " " + _LATEST.format(name="all")

_SEVERITY = "coalesce(greatest(" + ", ".join(
    f"CASE WHEN contains(lower({{col}}), '{k}') THEN CAST({w} AS DOUBLE) END" for k, w in SEVERITY_WEIGHTS) + "), CAST(0.5 AS DOUBLE))"

FEATURES_CTE = BASE_CTE + ", " + _CODES + ", " + _TREND.format(name="tr", src="train", keys="base") + """,
ref AS (SELECT max(year) AS reference_year FROM train),
feats AS (
    SELECT b.position, b.split, coalesce(cc.code, 0) AS category_code, coalesce(ac.code, 0) AS area_code,
           coalesce(g.lat, 34.0522) AS lat, coalesce(g.lng, -118.2437) AS lng, b.year, b.hour, b.day_of_week,
           b.month, """ + _SEVERITY.format(col="b.category") + """ AS severity,
           CASE WHEN b.year IS NULL THEN 1.0
                ELSE exp(-0.35 * greatest(0, (SELECT reference_year FROM ref) - b.year)) END AS recency,
           CASE WHEN b.year IS NULL THEN 0.0 ELSE coalesce(t.trend, 0.0) END AS trend, b.label
    FROM labelled b
    LEFT JOIN codes cc ON cc.kind = 'category' AND cc.value = b.category
    LEFT JOIN codes ac ON ac.kind = 'area' AND ac.value = b.area
    LEFT JOIN area_centroids g ON g.area = b.area
    LEFT JOIN score_tr t ON t.area = b.area AND t.year = b.year AND t.month = b.month)"""

TRAINING_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT position, split, category_code, area_code, lat, lng, year, hour, day_of_week, month, severity, recency, trend
FROM feats"""

RISK_TARGET_SQL = "WITH " + FEATURES_CTE + """
SELECT position, split, CAST(round_even(least(greatest(
    50.0 * label + 30.0 * severity + 15.0 * recency + 2.5 * (trend + 1.0), 0.0), 100.0), 0) AS INTEGER)
    AS risk_target FROM feats"""

TIME_SERIES_FOLDS_SQL = "WITH " + BASE_CTE + """, nt AS (SELECT count(*) AS n, count(*) // 4 AS t FROM train),
f AS (SELECT k AS fold, n, t, n - (3 - k) * t AS s FROM nt, range(0, 3) r(k))
SELECT CAST(fold AS INTEGER) AS fold, 'train' AS role, CAST(0 AS BIGINT) AS first_position,
       CAST(s - 1 AS BIGINT) AS last_position, CAST(s AS BIGINT) AS row_count FROM f WHERE t > 0
UNION ALL
SELECT CAST(fold AS INTEGER), 'validate', CAST(s AS BIGINT), CAST(s + t - 1 AS BIGINT), CAST(t AS BIGINT)
FROM f WHERE t > 0"""

EXPORT_AGGREGATES_SQL = "WITH " + BASE_CTE + """
SELECT area AS Area_Name, year AS Crime_Year, month AS Crime_Month, count(*) AS Crime_Count
FROM train WHERE year IS NOT NULL GROUP BY area, year, month"""

SEVERITY_SCORE_SQL = "WITH " + CLEAN_CTE + " SELECT category, " + _SEVERITY.format(col="category") + \
    " AS severity FROM (SELECT DISTINCT category FROM clean)"

MODEL_INPUT_DRIFT_SQL = "WITH " + BASE_CTE + """,
cases AS (
    SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS live_month, area, crime_type AS category,
           hour(timezone('UTC', created_at)) AS hour, isodow(timezone('UTC', created_at)) - 1 AS day_of_week
    FROM crime_cases WHERE created_at IS NOT NULL),
old AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f}::VARCHAR AS value, count(*) / (SELECT count(*) FROM train) AS share FROM train GROUP BY 2"
    for f in ("area", "category", "hour", "day_of_week")) + """),
live AS (""" + " UNION ALL ".join(
    f"SELECT live_month, '{f}' AS field, {f}::VARCHAR AS value, count(*) AS n FROM cases GROUP BY 1, 3"
    for f in ("area", "category", "hour", "day_of_week")) + """),
months AS (SELECT live_month, field, sum(n)::BIGINT AS case_count FROM live GROUP BY ALL),
both_sides AS (
    SELECT m.live_month, m.field, m.case_count, o.value, o.share FROM months m JOIN old o USING (field)
    UNION ALL
    SELECT m.live_month, m.field, m.case_count, l.value, 0 FROM months m JOIN live l USING (live_month, field)
    WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.field = l.field AND o.value IS NOT DISTINCT FROM l.value))
SELECT b.live_month, b.field, b.case_count, sum(abs(coalesce(l.n, 0) / b.case_count - b.share)) / 2 AS distance,
       coalesce(sum(l.n) FILTER (WHERE b.share = 0), 0) / b.case_count AS unseen_share
FROM both_sides b LEFT JOIN live l ON l.live_month = b.live_month AND l.field = b.field
     AND l.value IS NOT DISTINCT FROM b.value
GROUP BY b.live_month, b.field, b.case_count"""
