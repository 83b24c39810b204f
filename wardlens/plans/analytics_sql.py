"""Expected-result SQL (DuckDB dialect) for the analytics jobs, used by the tests.

Each constant states what one job returns, over views named after the
portal's tables. Shared pieces are kept as fragments so every statement reads
the same cleaning rules.
"""

# Python's white-space class for trimming, in RE2 syntax.
_WS = r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


_CANON = """
    SELECT case_id,
           CASE WHEN regexp_full_match(incident_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_strptime(incident_date, '%Y-%m-%d') END AS incident_ts,
           incident_time, area_name AS area, crime_category AS category, victim_gender,
           premises_description AS premises, area_risk_level, crime_year AS year, crime_month AS month
    FROM {src}"""

_HOUR = f"""CASE WHEN incident_time IS NULL THEN 12
     WHEN NOT regexp_full_match({_strip("replace(incident_time, ':', '')")}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 12
     ELSE CAST(least(greatest(
        CASE WHEN trunc(CAST({_strip("replace(incident_time, ':', '')")} AS DOUBLE)) >= 100
             THEN floor(trunc(CAST({_strip("replace(incident_time, ':', '')")} AS DOUBLE)) / 100)
             ELSE trunc(CAST({_strip("replace(incident_time, ':', '')")} AS DOUBLE)) END, 0), 23) AS INTEGER) END"""

INCIDENTS_CTE = "incidents AS (" + _CANON.format(src="incident_reports") + ")"

CLEAN_CTE = ("dedup AS (SELECT DISTINCT * FROM incident_reports), canon AS (" + _CANON.format(src="dedup") + "), "
             f"""clean AS (
    SELECT case_id, incident_ts, incident_time,
           {_strip("coalesce(area, 'Unknown')")} AS area,
           {_strip("coalesce(category, 'Unknown')")} AS category,
           coalesce(victim_gender, 'U') AS victim_gender, coalesce(premises, 'Unknown') AS premises,
           area_risk_level, year, month
    FROM canon WHERE incident_ts IS NOT NULL AND area_risk_level IS NOT NULL),
enriched AS (
    SELECT case_id, incident_ts, incident_time, area, category, victim_gender, premises, area_risk_level,
           year, CAST(month(incident_ts) AS INTEGER) AS month, {_HOUR} AS hour,
           CAST(isodow(incident_ts) - 1 AS INTEGER) AS day_of_week
    FROM clean)""")

COMBINED_CTE = INCIDENTS_CTE + """, combined AS (
    SELECT area, category, incident_ts, year, month, 'historical' AS source FROM incidents WHERE area IS NOT NULL
    UNION ALL
    SELECT area, crime_type, timezone('UTC', created_at), CAST(year(timezone('UTC', created_at)) AS INTEGER),
           CAST(month(timezone('UTC', created_at)) AS INTEGER), 'live_db'
    FROM crime_cases WHERE area IS NOT NULL)"""

# The example filter values of the map and dashboard form.
_FILTER = """lower(area) = 'northgate' AND regexp_matches(category, 'theft|robbery', 'i')
    AND incident_ts >= TIMESTAMP '2020-01-01' AND incident_ts <= TIMESTAMP '2023-12-31'"""

READ_INCIDENTS_CSV_SQL = "WITH " + INCIDENTS_CTE + " SELECT * FROM incidents"

CASES_AS_INCIDENTS_SQL = """
SELECT case_id, area, crime_type AS category, timezone('UTC', created_at) AS incident_ts,
       CAST(year(timezone('UTC', created_at)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', created_at)) AS INTEGER) AS month, 'live_db' AS source
FROM crime_cases WHERE area IS NOT NULL"""

COMBINE_SOURCES_SQL = "WITH " + COMBINED_CTE + " SELECT * FROM combined"

DEDUPE_INCIDENTS_SQL = "SELECT DISTINCT * FROM incident_reports"

CLEAN_INCIDENTS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

FILTER_INCIDENTS_SQL = "WITH " + COMBINED_CTE + " SELECT * FROM combined WHERE " + _FILTER

INCIDENT_HOUR_SQL = f"SELECT case_id, incident_time, {_HOUR} AS hour FROM incident_reports"

CALENDAR_FEATURES_SQL = "WITH " + CLEAN_CTE + " SELECT case_id, incident_ts, year, month, day_of_week FROM enriched"

AREA_TOTALS_SQL = "WITH " + COMBINED_CTE + " SELECT area, count(*) AS incident_count FROM combined GROUP BY area"

AREA_MONTHLY_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT area, year, month, count(*) AS incident_count FROM enriched WHERE year IS NOT NULL GROUP BY area, year, month"""

AREA_TOP_CATEGORY_SQL = "WITH " + CLEAN_CTE + """, counts AS (
    SELECT area, category, count(*) AS n FROM clean GROUP BY area, category)
SELECT area, category AS top_category, n AS category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY n DESC, category ASC) AS rn FROM counts)
WHERE rn = 1"""

AREA_MONTHLY_AVERAGE_SQL = "WITH " + CLEAN_CTE + """, monthly AS (
    SELECT area, year, month, count(*) AS n FROM enriched WHERE year IS NOT NULL GROUP BY area, year, month)
SELECT area, count(*) AS months_observed, avg(n) AS monthly_average FROM monthly GROUP BY area"""

GEOCODE_AREAS_SQL = "WITH " + CLEAN_CTE + """
SELECT a.area, coalesce(g.lat, 34.0522) AS lat, coalesce(g.lng, -118.2437) AS lng, g.area IS NOT NULL AS in_gazetteer
FROM (SELECT DISTINCT area FROM clean) a LEFT JOIN area_centroids g ON a.area = g.area"""

_CELLS = """, cats AS (
    SELECT area, category, count(*) AS n FROM {src} WHERE category IS NOT NULL GROUP BY area, category),
top AS (SELECT area, category AS top_category FROM (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY n DESC, category ASC) AS rn FROM cats) WHERE rn = 1),
cells AS (
    SELECT c.area, c.incident_count, c.live_count, t.top_category,
           round(coalesce(g.lat, 34.0522), 3) AS lat, round(coalesce(g.lng, -118.2437), 3) AS lng
    FROM (SELECT area, count(*) AS incident_count, count(*) FILTER (WHERE source = 'live_db') AS live_count
          FROM {src} GROUP BY area) c
    LEFT JOIN top t ON c.area = t.area LEFT JOIN area_centroids g ON c.area = g.area)"""

HEATMAP_CELLS_SQL = "WITH " + COMBINED_CTE + _CELLS.format(src="combined") + " SELECT * FROM cells"

HEATMAP_TIERS_SQL = "WITH " + COMBINED_CTE + _CELLS.format(src="combined") + """, q AS (
    SELECT quantile_cont(incident_count, 0.33) AS p33, quantile_cont(incident_count, 0.66) AS p66,
           max(incident_count) AS mx FROM cells)
SELECT area, incident_count, p33, p66, round(incident_count / mx, 3) AS intensity,
       CASE WHEN incident_count >= p66 THEN 'high' WHEN incident_count >= p33 THEN 'medium' ELSE 'low' END AS tier
FROM cells, q"""

_KPIS = """, per_area AS (
    SELECT area, count(*) AS n, count(*) FILTER (WHERE source = 'live_db') AS live FROM {src} GROUP BY area),
stats AS (
    SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_incidents,
           CAST(coalesce(sum(live), 0) AS BIGINT) AS live_incidents,
           quantile_cont(n, 0.75) AS q75, avg(n) AS mean_n, max(n) AS max_n FROM per_area),
kpis AS (
    SELECT total_incidents, live_incidents,
           (SELECT count(*) FROM per_area, stats s2 WHERE per_area.n >= s2.q75) AS high_risk_areas,
           CAST(coalesce(floor(least(100.0, mean_n / max_n * 100.0)), 0) AS INTEGER) AS risk_index
    FROM stats)"""

DASHBOARD_KPIS_SQL = "WITH " + COMBINED_CTE + _KPIS.format(src="combined") + """
SELECT total_incidents, live_incidents, high_risk_areas, risk_index,
       CASE WHEN risk_index >= 65 THEN 'High Risk' WHEN risk_index >= 35 THEN 'Medium Risk' ELSE 'Low Risk' END
         AS risk_label
FROM kpis"""

FILTER_FACETS_SQL = "WITH " + COMBINED_CTE + """, filtered AS (SELECT * FROM combined WHERE """ + _FILTER + """),
areas AS (SELECT DISTINCT area AS value FROM combined),
cats AS (SELECT DISTINCT category AS value FROM filtered WHERE category IS NOT NULL ORDER BY value LIMIT 80)
SELECT 'area' AS facet, value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM areas WHERE EXISTS (SELECT 1 FROM filtered)
UNION ALL
SELECT 'category', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
FROM cats WHERE EXISTS (SELECT 1 FROM filtered)"""

_MONTHLY = """SELECT month, incident_count FROM (
    SELECT strftime(incident_ts, '%Y-%m') AS month, count(*) AS incident_count
    FROM {src} WHERE incident_ts IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 24)"""

MONTHLY_TREND_SQL = "WITH " + COMBINED_CTE + " " + _MONTHLY.format(src="combined") + " ORDER BY month"

_TOP = """SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, {key}) AS INTEGER) AS rank, {key}, incident_count
FROM (SELECT {key}, count(*) AS incident_count FROM {src} {where} GROUP BY {key}
      ORDER BY incident_count DESC, {key} LIMIT {k})"""

TOP_AREAS_SQL = "WITH " + COMBINED_CTE + " " + _TOP.format(key="area", src="combined", where="", k=10)

CATEGORY_DISTRIBUTION_SQL = "WITH " + COMBINED_CTE + " " + _TOP.format(
    key="category", src="combined", where="WHERE category IS NOT NULL", k=12)

HOTSPOT_SHARE_SQL = "WITH " + COMBINED_CTE + ", top AS (" + _TOP.format(
    key="area", src="combined", where="", k=5) + """)
SELECT rank, area, incident_count, round(incident_count * 100.0 / (SELECT count(*) FROM combined), 1) AS share_pct
FROM top"""

DASHBOARD_SUMMARY_SQL = "WITH " + COMBINED_CTE + _KPIS.format(src="combined") + """,
months AS (""" + _MONTHLY.format(src="combined") + """),
areas AS (""" + _TOP.format(key="area", src="combined", where="", k=10) + """),
cats AS (""" + _TOP.format(key="category", src="combined", where="WHERE category IS NOT NULL", k=12) + """)
SELECT 'kpi' AS section, 'total_incidents' AS label, 0 AS rank, CAST(total_incidents AS DOUBLE) AS value FROM kpis
UNION ALL SELECT 'kpi', 'live_incidents', 0, CAST(live_incidents AS DOUBLE) FROM kpis
UNION ALL SELECT 'kpi', 'high_risk_areas', 0, CAST(high_risk_areas AS DOUBLE) FROM kpis
UNION ALL SELECT 'kpi', 'risk_index', 0, CAST(risk_index AS DOUBLE) FROM kpis
UNION ALL SELECT 'monthly', month, CAST(row_number() OVER (ORDER BY month) AS INTEGER), CAST(incident_count AS DOUBLE)
          FROM months
UNION ALL SELECT 'top_areas', area, rank, CAST(incident_count AS DOUBLE) FROM areas
UNION ALL SELECT 'categories', category, rank, CAST(incident_count AS DOUBLE) FROM cats"""


def _cleaned(expr: str) -> str:
    return f"coalesce(nullif({_strip(expr)}, ''), 'Unknown')"


STANDARDIZE_AREAS_SQL = f"""
WITH names AS (
    SELECT area_name AS spelling, 1 AS old, 0 AS live FROM incident_reports
    UNION ALL SELECT area, 0, 1 FROM crime_cases),
spellings AS (
    SELECT spelling, {_cleaned("spelling")} AS clean, sum(old) AS historical_rows, sum(live) AS live_rows
    FROM names WHERE spelling IS NOT NULL GROUP BY spelling),
targets AS (
    SELECT lower({_cleaned("alias")}) AS alias, min({_cleaned("area")}) AS target FROM area_aliases
    WHERE area IS NOT NULL GROUP BY 1),
folded AS (
    SELECT s.*, target, lower(coalesce(target, clean)) AS fold FROM spellings s LEFT JOIN targets t
    ON lower(s.clean) = t.alias),
official AS (SELECT lower({_cleaned("area")}) AS fold, min(area) AS name FROM area_centroids GROUP BY 1),
common AS (
    SELECT DISTINCT ON (fold) fold, clean AS name FROM (
        SELECT fold, clean, sum(historical_rows + live_rows) AS n FROM folded WHERE fold = lower(clean) GROUP BY ALL)
    ORDER BY fold, n DESC, clean),
aliased AS (SELECT fold, min(target) AS name FROM folded GROUP BY fold)
SELECT spelling, coalesce(o.name, c.name, a.name) AS standard_area, CAST(historical_rows AS BIGINT) AS historical_rows,
       CAST(live_rows AS BIGINT) AS live_rows
FROM folded f LEFT JOIN official o USING (fold) LEFT JOIN common c USING (fold) LEFT JOIN aliased a USING (fold)"""

INCIDENT_SPIKES_SQL = "WITH " + CLEAN_CTE + """,
monthly AS (
    SELECT area, category, date_trunc('month', incident_ts)::DATE AS month, count(*) AS n FROM enriched GROUP BY ALL),
before AS (
    SELECT m.area, m.category, m.month, m.n, coalesce(sum(p.n), 0) AS s, coalesce(sum(p.n * p.n), 0) AS q
    FROM monthly m LEFT JOIN monthly p ON p.area = m.area AND p.category = m.category AND p.month < m.month
         AND p.month >= m.month - INTERVAL 12 MONTH
    GROUP BY ALL)
SELECT area, category, month, n AS incident_count, s / 12 AS mean_before, sqrt(12 * q - s * s) / 12 AS sd_before
FROM before
WHERE n >= 5 AND month >= (SELECT min(month) FROM monthly) + INTERVAL 12 MONTH AND 12 * n > s
  AND (12 * n - s) * (12 * n - s) > 9 * (12 * q - s * s)"""
