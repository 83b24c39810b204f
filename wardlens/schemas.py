"""Fixed schemas of the tables the jobs read. Columns are always chosen by name."""

from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INCIDENT_EXPORT = _struct(
    ("case_id", L), ("incident_date", S), ("incident_time", S), ("area_name", S), ("crime_category", S),
    ("victim_gender", S), ("premises_description", S), ("area_risk_level", S), ("crime_year", I),
    ("crime_month", I),
)

# Canonical incident rows after reading the export by name.
INCIDENTS = _struct(
    ("case_id", L), ("incident_ts", TS), ("incident_time", S), ("area", S), ("category", S),
    ("victim_gender", S), ("premises", S), ("area_risk_level", S), ("year", I), ("month", I),
)

CLEAN_INCIDENTS = _struct(*[(f.name, f.dataType) for f in INCIDENTS.fields],
                          ("hour", I), ("day_of_week", I))

COMBINED = _struct(("area", S), ("category", S), ("incident_ts", TS), ("year", I), ("month", I), ("source", S))

GAZETTEER = _struct(("area", S), ("lat", D), ("lng", D))
ALIASES = _struct(("alias", S), ("area", S))

CASES = _struct(
    ("case_id", L), ("case_title", S), ("crime_type", S), ("area", S), ("status", S), ("sho_id", L),
    ("investigator_name", S), ("created_at", TS),
)
CASE_DETAILS = _struct(
    ("detail_id", L), ("case_id", L), ("full_story", S), ("suspect_info", S), ("evidence_notes", S),
    ("is_encrypted", I),
)
CASE_CHANGES = _struct(
    ("change_id", L), ("op", S), ("case_id", L), ("case_title", S), ("crime_type", S), ("area", S),
    ("status", S), ("investigator_name", S), ("full_story", S), ("suspect_info", S), ("evidence_notes", S),
    ("acting_user_id", L), ("changed_at", TS), ("received_at", TS),
)
USERS = _struct(
    ("u_id", L), ("username", S), ("role", S), ("assigned_area", S), ("login_attempts", I),
    ("locked_until", TS), ("last_login", TS), ("created_at", TS),
)
ACCOUNT_REQUESTS = _struct(
    ("req_id", L), ("requested_at", TS), ("acting_user_id", L), ("op", S), ("target_u_id", L),
    ("username", S), ("role", S), ("assigned_area", S),
)
AUDIT_LOG = _struct(
    ("log_id", L), ("user_id", L), ("username", S), ("action", S), ("table_affected", S),
    ("ip_address", S), ("status", S), ("logged_at", TS),
)
API_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("received_at", TS), ("ip_address", S), ("route", S),
    ("username", S), ("user_id", L), ("password_ok", B),
)
CHAT_MESSAGES = _struct(("message_id", L), ("sent_at", TS), ("user_id", L), ("text", S))

TABLES = {
    "incident_reports": INCIDENT_EXPORT,
    "area_centroids": GAZETTEER,
    "area_aliases": ALIASES,
    "crime_cases": CASES,
    "case_details": CASE_DETAILS,
    "case_changes": CASE_CHANGES,
    "portal_users": USERS,
    "account_requests": ACCOUNT_REQUESTS,
    "audit_log": AUDIT_LOG,
    "api_requests": API_REQUESTS,
    "chat_messages": CHAT_MESSAGES,
}
