"""Who used the portal, when, and with which rights: access review and login sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.accounts import AREA_ROLES
from wardlens.operators.tables import CASE_DELETE_ROLES, CASE_EDITOR_ROLES, distinct_changes

ADMIN_ACTIONS = ("DELETE_CASE", "ADD_USER", "DELETE_USER", "UNLOCK_USER", "VIEW_LOGS")
CASE_ACTIONS = ("VIEW_CASES", "ADD_CASE", "UPDATE_CASE", "VIEW_DETAILS", "SAVE_DETAILS")
SESSION_HOURS = 2
LOGIN_ROUTE = "/api/login"


def _not_allowed(action: Column, role: Column) -> Column:
    """Whether an account's role lacks the right to an action; actions not listed are open to all."""
    lacks = F.when(action.isin(*ADMIN_ACTIONS), ~role.isin(*CASE_DELETE_ROLES)).when(
        action.isin(*CASE_ACTIONS), ~role.isin(*CASE_EDITOR_ROLES)).otherwise(F.lit(False))
    return F.coalesce(lacks, F.lit(True))


def successful_entries(audit: DataFrame) -> DataFrame:
    return audit.where((F.col("status") == "SUCCESS") & F.col("user_id").isNotNull())


def breaches(audit: DataFrame, users: DataFrame) -> DataFrame:
    """Every successful audit entry whose user has no right to the action, with that user's role."""
    guarded = successful_entries(audit).where(F.col("action").isin(*ADMIN_ACTIONS, *CASE_ACTIONS))
    roles = users.select(F.col("u_id").alias("user_id"), "role")
    return guarded.join(roles, "user_id", "left").where(_not_allowed(F.col("action"), F.col("role"))).select(
        "log_id", "user_id", "role", "action", "logged_at")


def hidden_changes(changes: DataFrame, cases: DataFrame, users: DataFrame) -> DataFrame:
    """Requests to change an existing case that the acting user is not allowed to see."""
    asked = distinct_changes(changes).where(F.col("op").isin("update", "delete", "save_details")).select(
        "change_id", "op", "case_id", F.col("acting_user_id").alias("user_id"))
    viewers = users.select(F.col("u_id").alias("user_id"), "role", "assigned_area")
    sees = F.when(F.col("role") == "Admin", F.lit(True)).when(
        F.col("role").isin(*AREA_ROLES), F.col("area") == F.col("assigned_area")).otherwise(F.lit(False))
    return asked.join(cases.select("case_id", "area"), "case_id").join(viewers, "user_id", "left").where(
        ~F.coalesce(sees, F.lit(False))).select("change_id", "user_id", "op", "case_id", "area")


def access_review(users: DataFrame, audit: DataFrame, changes: DataFrame, found_breaches: DataFrame,
                  found_hidden: DataFrame) -> DataFrame:
    """(user_id, role, action_count, last_action_at, breach_count, hidden_changes) for every account, log user and
    requester. A user without an account has no role."""
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    used = successful_entries(audit).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("action_count"), F.max("logged_at").alias("last_action_at"))
    everyone = users.select(F.col("u_id").alias("user_id")).union(used.select("user_id")).union(
        changes.where(F.col("acting_user_id").isNotNull()).select("acting_user_id")).distinct()
    joined = everyone.join(users.select(F.col("u_id").alias("user_id"), "role"), "user_id", "left")
    for part in (used, counts(found_breaches, "breach_count"), counts(found_hidden, "hidden_changes")):
        joined = joined.join(part, "user_id", "left")

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return joined.select("user_id", "role", number("action_count"), "last_action_at", number("breach_count"),
                         number("hidden_changes"))


def login_sessions(outcomes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sessions, requests that no session covers).

    A successful login opens a session for requests of its account within the next two hours; a request belongs to the
    latest one. Time is cut into stretches of that length, and a session is looked up in its own and the next stretch,
    so an account with very many requests is spread over tasks."""
    length = SESSION_HOURS * 3600
    stretch = F.floor(F.unix_seconds("at") / length)
    starts = outcomes.where((F.col("outcome") == "SUCCESS") & F.col("u_id").isNotNull()).select(
        F.col("request_id").alias("session_id"), "u_id", F.col("requested_at").alias("started_at")).checkpoint()
    asked = requests.where((F.col("route") != LOGIN_ROUTE) & F.col("user_id").isNotNull()).dropDuplicates(
        ["request_id"]).select("request_id", F.col("user_id").alias("u_id"), F.col("requested_at").alias("at"), "route")
    opened = starts.select("u_id", F.col("started_at").alias("at"), "session_id", "started_at").select(
        "*", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    events = asked.withColumn("stretch", stretch).unionByName(opened, allowMissingColumns=True)
    order = Window.partitionBy("u_id", "stretch").orderBy("at", F.col("session_id").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.col("session_id").isNotNull(), F.struct("session_id", "started_at")), ignorenulls=True)
    placed = events.withColumn("session", latest.over(order)).where(F.col("request_id").isNotNull())
    valid = F.unix_micros("at") - F.unix_micros("session.started_at") < length * 1_000_000
    placed = placed.select("request_id", "u_id", F.col("at").alias("requested_at"), "route",
                           F.when(valid, F.col("session.session_id")).alias("session_id")).checkpoint()
    used = placed.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("request_count"), F.max("requested_at").alias("last_request_at"),
        F.sort_array(F.collect_set("route")).alias("routes"))
    sessions = starts.join(used, "session_id", "left").select(
        "session_id", "u_id", "started_at", F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count"),
        "last_request_at", F.coalesce("routes", F.array().cast("array<string>")).alias("routes"))
    return sessions, placed.where(F.col("session_id").isNull()).drop("session_id")
