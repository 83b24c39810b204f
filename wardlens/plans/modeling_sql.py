"""Expected-result SQL (DuckDB dialect) for look-ups, scenario features and the forecast's test months."""

from wardlens.functions.severity import SEVERITY_WEIGHTS
from wardlens.plans.tables_sql import _CHANGES
from wardlens.plans.training_sql import _CODES, BASE_CTE

_PROFILE = """totals AS (SELECT area, count(*) AS n FROM train GROUP BY area),
tops AS (
    SELECT DISTINCT ON (area) area, category FROM (SELECT area, category, count(*) AS n FROM train GROUP BY ALL)
    ORDER BY area, n DESC, category),
means AS (
    SELECT area, avg(n) AS monthly FROM (
        SELECT area, year, month, count(*) AS n FROM train WHERE year IS NOT NULL GROUP BY ALL) GROUP BY area)"""

AREA_PROFILE_SQL = "WITH " + BASE_CTE + ", " + _PROFILE + """
SELECT c.area, coalesce(n, 0) AS historical_total, tops.category AS top_category,
       coalesce(monthly, 50.0) AS monthly_average
FROM (SELECT DISTINCT area FROM crime_cases) c LEFT JOIN totals USING (area) LEFT JOIN tops USING (area)
     LEFT JOIN means USING (area)"""

OPEN_CASE_LOOKUP_SQL = """
SELECT a.area, o.case_id, o.case_title, o.investigator_name FROM (SELECT DISTINCT area FROM crime_cases) a LEFT JOIN (
    SELECT DISTINCT ON (area) * FROM crime_cases WHERE status = 'Open' ORDER BY area, case_id) o USING (area)"""

_SEVERITY = "coalesce(greatest(" + ", ".join(
    f"CASE WHEN lower(category) LIKE '%{word}%' THEN {weight} END" for word, weight in SEVERITY_WEIGHTS) + "), 0.5)"

REQUEST_FEATURES_SQL = "WITH " + BASE_CTE + ", " + _CODES + f""",
asked AS (
    SELECT case_id, area, crime_type AS category,
           coalesce(timezone('UTC', created_at), TIMESTAMP '2025-03-01 12:00') AS t FROM crime_cases),
monthly AS (
    SELECT area, year * 12 + month AS m, count(*) AS n FROM train WHERE year IS NOT NULL GROUP BY ALL),
latest AS (
    SELECT area, list(n ORDER BY m) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY area ORDER BY m DESC) AS back FROM monthly) WHERE back <= 3
    GROUP BY area),
trends AS (
    SELECT area, CASE WHEN len(n) < 2 THEN 0.0
                      ELSE least(greatest((n[-1] - n[1]) / list_avg(n), -1.0), 1.0) END AS trend FROM latest)
SELECT case_id, coalesce(c.code, 0) AS category_code, coalesce(a.code, 0) AS area_code,
       coalesce(g.lat, 34.0522) AS lat, coalesce(g.lng, -118.2437) AS lng, CAST(year(t) AS INTEGER) AS year,
       CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS day_of_week,
       CAST(month(t) AS INTEGER) AS month, {_SEVERITY} AS severity,
       exp(-0.35 * greatest(0, (SELECT max(year) FROM train) - year(t))) AS recency, coalesce(trend, 0.0) AS trend
FROM asked LEFT JOIN codes c ON c.kind = 'category' AND c.value = category
     LEFT JOIN codes a ON a.kind = 'area' AND a.value = asked.area
     LEFT JOIN area_centroids g ON g.area = asked.area LEFT JOIN trends ON trends.area = asked.area"""

APPEND_AUDIT_LOG_SQL = "WITH " + _CHANGES + """
judged AS (
    SELECT *, CASE WHEN op = 'delete' THEN actor_role = 'Admin'
                   ELSE actor_role IN ('Admin', 'SHO', 'Inspector') END IS TRUE AS allowed FROM ch)
SELECT (SELECT max(log_id) FROM audit_log) + row_number() OVER (ORDER BY changed_at, change_id) AS log_id,
       acting_user_id AS user_id, actor_name AS username,
       CASE WHEN NOT allowed THEN 'Auth' WHEN op = 'save_details' THEN 'Case_Details' ELSE 'Criminal_Cases' END
         AS table_affected,
       'unknown' AS ip_address, CASE WHEN allowed THEN 'SUCCESS' ELSE 'FORBIDDEN' END AS status, changed_at AS logged_at
FROM judged"""

FORECAST_BACKTEST_SQL = "WITH " + BASE_CTE + ", " + _PROFILE + """,
tested AS (
    SELECT unnest(range(1, 1 + date_diff('month', (SELECT max(incident_ts) FROM train), max(incident_ts)))) AS k,
           date_trunc('month', (SELECT max(incident_ts) FROM train)) AS start FROM enriched),
months AS (SELECT (start + to_months(CAST(k AS INTEGER)))::TIMESTAMP AS m FROM tested),
counts AS (SELECT area, date_trunc('month', incident_ts)::TIMESTAMP AS m, count(*) AS n FROM enriched GROUP BY ALL),
grid AS (
    SELECT a.area, months.m, coalesce(c.n, 0) AS actual, coalesce(b.n, 0) AS before, coalesce(monthly, 50.0) AS mean
    FROM (SELECT DISTINCT area FROM train) a CROSS JOIN months LEFT JOIN counts c ON c.area = a.area AND c.m = months.m
         LEFT JOIN counts b ON b.area = a.area AND b.m = months.m - INTERVAL 12 MONTH LEFT JOIN means ON means.area = a.area)
SELECT area, CAST(count(*) AS INTEGER) AS months, CAST(sum(actual) AS BIGINT) AS actual_total,
       avg(abs(mean - actual)) AS mean_mae, avg(abs(before - actual)) AS last_year_mae
FROM grid GROUP BY area"""
