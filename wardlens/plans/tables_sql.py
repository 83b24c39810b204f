"""Expected-result SQL (DuckDB dialect) for the table and access jobs, used by the tests."""

from wardlens.plans.analytics_sql import _strip

_TAG = r"(?s)<!--.*?-->|</?[A-Za-z][^<>]*>"
_FRAGMENTS = ("'--", "; DROP", "UNION SELECT", "1=1")


def sanitize_sql(expr: str, limit: int) -> str:
    """The text clean-up in SQL: strip tags, escape, cut to ``limit`` characters, delete fragments, trim."""
    s = f"regexp_replace(coalesce({expr}, ''), '{_TAG}', '', 'g')"
    s = f"replace(replace(replace({s}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    s = f"substring({s}, 1, {limit})"
    for frag in _FRAGMENTS:
        s = f"replace({s}, '{frag.replace(chr(39), chr(39) * 2)}', '')"
    return _strip(s)


VISIBLE_CASES_SQL = """
SELECT c.* FROM crime_cases c, (SELECT role, assigned_area FROM portal_users WHERE u_id = 2) v
WHERE v.role = 'Admin' OR (v.role IN ('SHO', 'Inspector') AND c.area = v.assigned_area)"""

USER_DIRECTORY_SQL = """
SELECT u_id, username, role, assigned_area, login_attempts, last_login, created_at FROM portal_users"""

RECENT_AUDIT_LOG_SQL = "SELECT * FROM audit_log ORDER BY log_id DESC LIMIT 100"

TABLE_COUNTS_SQL = """
SELECT 'crime_cases' AS table_name, count(*) AS row_count FROM crime_cases
UNION ALL SELECT 'case_details', count(*) FROM case_details
UNION ALL SELECT 'portal_users', count(*) FROM portal_users
UNION ALL SELECT 'audit_log', count(*) FROM audit_log"""

VALIDATE_RECORDS_SQL = f"""
WITH acc AS (
    SELECT 'account' AS source, req_id AS record_id, list_filter([
        CASE WHEN coalesce(username, '') = '' THEN 'username_missing' END,
        CASE WHEN NOT regexp_full_match(coalesce(username, ''), '[A-Za-z0-9_]{{1,50}}') THEN 'username_format' END,
        CASE WHEN role IS NOT NULL AND role NOT IN ('Admin', 'SHO', 'Inspector', 'User') THEN 'role_invalid' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM account_requests WHERE op = 'add'),
ch AS (SELECT DISTINCT ON (change_id) * FROM case_changes),
cs AS (
    SELECT 'case' AS source, change_id AS record_id, list_filter([
        CASE WHEN case_title IS NOT NULL AND {_strip('case_title')} = '' THEN 'title_missing' END,
        CASE WHEN area IS NULL OR {_strip('area')} = '' THEN 'area_missing' END
    ], lambda x: x IS NOT NULL) AS reasons FROM ch WHERE op = 'add'
    UNION ALL
    SELECT 'case', change_id, list_filter([
        CASE WHEN status IS NOT NULL AND status NOT IN ('Open', 'Closed', 'Under Investigation')
             THEN 'status_invalid' END], lambda x: x IS NOT NULL) FROM ch WHERE op = 'update')
SELECT source, record_id, len(reasons) = 0 AS valid, reasons FROM (SELECT * FROM acc UNION ALL SELECT * FROM cs)"""

_CHANGES = """ch AS (
    SELECT DISTINCT ON (change_id) c.*, u.role AS actor_role, u.username AS actor_name
    FROM case_changes c LEFT JOIN portal_users u ON u.u_id = c.acting_user_id),"""

APPEND_CASES_SQL = "WITH " + _CHANGES + f"""
adds AS (
    SELECT change_id, changed_at, acting_user_id,
           {sanitize_sql("coalesce(case_title, 'Untitled')", 100)} AS title,
           {sanitize_sql("coalesce(crime_type, 'Unknown')", 50)} AS ctype,
           {sanitize_sql("coalesce(area, '')", 50)} AS area,
           {sanitize_sql("coalesce(investigator_name, 'Unknown')", 100)} AS inv, actor_role
    FROM ch WHERE op = 'add')
SELECT (SELECT max(case_id) FROM crime_cases) + row_number() OVER (ORDER BY changed_at, change_id) AS case_id,
       title AS case_title, ctype AS crime_type, area, 'Open' AS status, acting_user_id AS sho_id,
       inv AS investigator_name, changed_at AS created_at
FROM adds WHERE title <> '' AND area <> '' AND actor_role IN ('Admin', 'SHO', 'Inspector')"""

UPDATE_CASES_SQL = "WITH " + _CHANGES + f"""
ups AS (
    SELECT case_id, changed_at, change_id, coalesce(status, 'Open') AS st,
           {sanitize_sql("coalesce(investigator_name, '')", 100)} AS inv
    FROM ch WHERE op = 'update' AND actor_role IN ('Admin', 'SHO', 'Inspector')
      AND coalesce(status, 'Open') IN ('Open', 'Closed', 'Under Investigation')),
latest AS (SELECT DISTINCT ON (case_id) * FROM ups ORDER BY case_id, changed_at DESC, change_id DESC)
SELECT c.case_id, c.case_title, c.crime_type, c.area, coalesce(l.st, c.status) AS status, c.sho_id,
       CASE WHEN l.st IS NOT NULL THEN l.inv ELSE c.investigator_name END AS investigator_name, c.created_at
FROM crime_cases c LEFT JOIN latest l USING (case_id)"""

DELETE_CASCADE_SQL = "WITH " + _CHANGES + """
dels AS (SELECT DISTINCT case_id FROM ch WHERE op = 'delete' AND actor_role = 'Admin' AND case_id IS NOT NULL)
SELECT * FROM case_details d WHERE d.case_id IS NULL OR d.case_id NOT IN (SELECT case_id FROM dels)"""

UPSERT_CASE_DETAILS_SQL = "WITH " + _CHANGES + f"""
saves AS (
    SELECT DISTINCT ON (case_id) case_id, changed_at, change_id,
           {sanitize_sql("full_story", 2000)} AS full_story, {sanitize_sql("suspect_info", 1000)} AS suspect_info,
           {sanitize_sql("evidence_notes", 1000)} AS evidence_notes
    FROM ch WHERE op = 'save_details' AND actor_role IN ('Admin', 'SHO', 'Inspector')
    ORDER BY case_id, changed_at DESC, change_id DESC)
SELECT detail_id, case_id,
       CASE WHEN coalesce(full_story, '') = '' THEN '' WHEN is_encrypted = 1
            THEN '[Encrypted — cannot decrypt with current session key]' ELSE full_story END AS full_story,
       CASE WHEN coalesce(suspect_info, '') = '' THEN '' WHEN is_encrypted = 1
            THEN '[Encrypted — cannot decrypt with current session key]' ELSE suspect_info END AS suspect_info,
       CASE WHEN coalesce(evidence_notes, '') = '' THEN '' WHEN is_encrypted = 1
            THEN '[Encrypted — cannot decrypt with current session key]' ELSE evidence_notes END AS evidence_notes
FROM case_details d WHERE NOT EXISTS (SELECT 1 FROM saves s WHERE s.case_id IS NOT DISTINCT FROM d.case_id)
UNION ALL
SELECT (SELECT max(detail_id) FROM case_details) + row_number() OVER (ORDER BY changed_at, change_id),
       case_id, full_story, suspect_info, evidence_notes FROM saves"""

PROTECT_CASE_DETAILS_SQL = """
SELECT detail_id, case_id,
       CASE WHEN coalesce(full_story, '') = '' THEN '' WHEN is_encrypted = 1
            THEN '[Encrypted — cannot decrypt with current session key]' ELSE full_story END AS full_story,
       CASE WHEN coalesce(suspect_info, '') = '' THEN '' WHEN is_encrypted = 1
            THEN '[Encrypted — cannot decrypt with current session key]' ELSE suspect_info END AS suspect_info,
       CASE WHEN coalesce(evidence_notes, '') = '' THEN '' WHEN is_encrypted = 1
            THEN '[Encrypted — cannot decrypt with current session key]' ELSE evidence_notes END AS evidence_notes
FROM case_details"""

INSERT_MISSING_SQL = f"""
WITH adds AS (
    SELECT req_id, requested_at, {sanitize_sql("username", 50)} AS un, {sanitize_sql("assigned_area", 50)} AS area,
           coalesce(role, 'Inspector') AS role FROM account_requests WHERE op = 'add'),
firsts AS (SELECT DISTINCT ON (un) * FROM adds WHERE un <> '' ORDER BY un, requested_at, req_id),
fresh AS (SELECT * FROM firsts WHERE un NOT IN (SELECT username FROM portal_users))
SELECT (SELECT max(u_id) FROM portal_users) + row_number() OVER (ORDER BY requested_at, req_id) AS u_id,
       un AS username, role, area AS assigned_area, 0 AS login_attempts, CAST(NULL AS TIMESTAMPTZ) AS locked_until,
       CAST(NULL AS TIMESTAMPTZ) AS last_login, requested_at AS created_at
FROM fresh"""


CASE_HISTORY_SQL = "WITH " + _CHANGES + f"""
adds AS (
    SELECT changed_at, change_id, {sanitize_sql("coalesce(case_title, 'Untitled')", 100)} AS title,
           {sanitize_sql("coalesce(area, '')", 50)} AS area,
           {sanitize_sql("coalesce(investigator_name, 'Unknown')", 100)} AS inv
    FROM ch WHERE op = 'add' AND actor_role IN ('Admin', 'SHO', 'Inspector')),
born AS (
    SELECT case_id, NULL AS t, -1 AS id, status, investigator_name AS inv, created_at AS ts FROM crime_cases
    UNION ALL
    SELECT (SELECT max(case_id) FROM crime_cases) + row_number() OVER (ORDER BY changed_at, change_id),
           changed_at, change_id, 'Open', inv, changed_at
    FROM adds WHERE title <> '' AND area <> ''),
later AS (
    SELECT c.case_id, c.op, c.changed_at AS ts, c.change_id AS id, coalesce(c.status, 'Open') AS status,
           {sanitize_sql("coalesce(c.investigator_name, '')", 100)} AS inv, c.actor_role,
           bool_or(c.op = 'delete' AND c.actor_role = 'Admin') OVER (
               PARTITION BY c.case_id ORDER BY c.changed_at, c.change_id) AS gone
    FROM ch c JOIN born b ON c.case_id = b.case_id
         AND (b.t IS NULL OR c.changed_at > b.t OR (c.changed_at = b.t AND c.change_id > b.id))),
ends AS (SELECT case_id, min(ts) AS gone_at FROM later WHERE op = 'delete' AND actor_role = 'Admin' GROUP BY case_id),
states AS (
    SELECT case_id, 0 AS later, ts AS sort_at, id, status, inv, ts FROM born
    UNION ALL
    SELECT case_id, 1, ts, id, status, inv, ts FROM later
    WHERE op = 'update' AND NOT gone AND actor_role IN ('Admin', 'SHO', 'Inspector')
      AND status IN ('Open', 'Closed', 'Under Investigation')),
marked AS (
    SELECT *, later = 0 OR status IS DISTINCT FROM lag(status) OVER w OR inv IS DISTINCT FROM lag(inv) OVER w AS starts
    FROM states WINDOW w AS (PARTITION BY case_id ORDER BY later, sort_at, id)),
periods AS (
    SELECT case_id, row_number() OVER w AS version, status, inv, ts, lead(later) OVER w AS next,
           lead(ts) OVER w AS next_at
    FROM marked WHERE starts WINDOW w AS (PARTITION BY case_id ORDER BY later, sort_at, id))
SELECT case_id, CAST(version AS INT) AS version, status, inv AS investigator_name, ts AS valid_from,
       CASE WHEN next IS NOT NULL THEN next_at ELSE gone_at END AS valid_to,
       CASE WHEN next IS NOT NULL THEN 'update' WHEN gone_at IS NOT NULL THEN 'delete' END AS end_reason
FROM periods LEFT JOIN ends USING (case_id)"""

ACCESS_REVIEW_SQL = """
WITH entries AS (
    SELECT a.*, u.role FROM audit_log a LEFT JOIN portal_users u ON a.user_id = u.u_id
    WHERE a.status = 'SUCCESS' AND a.user_id IS NOT NULL),
used AS (
    SELECT user_id, count(*) AS n, max(logged_at) AS last_at, count(*) FILTER (
        WHERE (action IN ('DELETE_CASE', 'ADD_USER', 'DELETE_USER', 'UNLOCK_USER', 'VIEW_LOGS')
               AND coalesce(role, '') <> 'Admin')
           OR (action IN ('VIEW_CASES', 'ADD_CASE', 'UPDATE_CASE', 'VIEW_DETAILS', 'SAVE_DETAILS')
               AND coalesce(role, '') NOT IN ('Admin', 'SHO', 'Inspector'))) AS breaches
    FROM entries GROUP BY user_id),
ch AS (SELECT DISTINCT change_id, op, case_id, acting_user_id FROM case_changes),
hidden AS (
    SELECT acting_user_id AS user_id, count(*) AS n FROM ch JOIN crime_cases c USING (case_id)
    LEFT JOIN portal_users u ON ch.acting_user_id = u.u_id
    WHERE op IN ('update', 'delete', 'save_details')
      AND NOT coalesce(u.role = 'Admin' OR (u.role IN ('SHO', 'Inspector') AND u.assigned_area = c.area), false)
    GROUP BY acting_user_id),
everyone AS (
    SELECT u_id AS user_id FROM portal_users UNION SELECT user_id FROM used
    UNION SELECT acting_user_id FROM case_changes WHERE acting_user_id IS NOT NULL)
SELECT e.user_id, u.role, coalesce(s.n, 0) AS action_count, s.last_at AS last_action_at,
       coalesce(s.breaches, 0) AS breach_count, coalesce(h.n, 0) AS hidden_changes
FROM everyone e LEFT JOIN portal_users u ON e.user_id = u.u_id LEFT JOIN used s ON e.user_id = s.user_id
     LEFT JOIN hidden h ON e.user_id = h.user_id"""
