"""Accounts and access: row-level case visibility, request validation, the user and
audit views, table counts, and batches of admin requests on accounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import is_blank, sanitize_text
from wardlens.operators.positions import with_positions
from wardlens.operators.tables import CASE_STATUSES
from wardlens.schemas import CASES, USERS

ROLES = ("Admin", "SHO", "Inspector", "User")
AREA_ROLES = ("SHO", "Inspector")
USERNAME_PATTERN = r"^[A-Za-z0-9_]{1,50}\z"


def visible_cases(cases: DataFrame, users: DataFrame, viewer_id: int) -> DataFrame:
    """Cases one account may see: all for Admin, its own area for SHO and Inspector, none otherwise."""
    viewer = users.where(F.col("u_id") == F.lit(viewer_id)).select(
        F.col("role").alias("_role"), F.col("assigned_area").alias("_area")).limit(1)
    allowed = (F.col("_role") == F.lit("Admin")) | (
        F.col("_role").isin(*AREA_ROLES) & (F.col("area") == F.col("_area")))
    # The viewer is at most one row of a unique key, so it is broadcast to the cases.
    return cases.crossJoin(F.broadcast(viewer)).where(allowed).select(*CASES.fieldNames()) \
        .orderBy(F.desc("case_id"))


def user_directory(users: DataFrame) -> DataFrame:
    """Accounts by id, without lock time or credentials."""
    return users.select("u_id", "username", "role", "assigned_area", "login_attempts", "last_login",
                        "created_at").orderBy("u_id")


def recent_audit_log(audit: DataFrame, k: int = 100) -> DataFrame:
    return audit.orderBy(F.desc("log_id")).limit(k)


def table_counts(tables: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, row_count) for every table that is present."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items() if df is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- validation -------------------------------------------------------------------------------

def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]), lambda x: x.isNotNull())


def validate_records(account_requests: DataFrame, case_changes: DataFrame) -> DataFrame:
    """(source, record_id, valid, reasons) for account adds and case adds and updates."""
    acc = account_requests.where(F.col("op") == F.lit("add")).select(
        F.lit("account").alias("source"), F.col("req_id").alias("record_id"),
        _reasons(
            (F.coalesce(F.col("username"), F.lit("")) == F.lit(""), "username_missing"),
            (~F.coalesce(F.col("username"), F.lit("")).rlike(USERNAME_PATTERN), "username_format"),
            (F.col("role").isNotNull() & ~F.col("role").isin(*ROLES), "role_invalid"),
        ).alias("reasons"))
    ch = case_changes.dropDuplicates(["change_id"])
    adds = ch.where(F.col("op") == F.lit("add")).select(
        F.lit("case").alias("source"), F.col("change_id").alias("record_id"),
        _reasons(
            (F.col("case_title").isNotNull() & F.coalesce(is_blank("case_title"), F.lit(False)), "title_missing"),
            (F.col("area").isNull() | F.coalesce(is_blank("area"), F.lit(True)), "area_missing"),
        ).alias("reasons"))
    ups = ch.where(F.col("op") == F.lit("update")).select(
        F.lit("case").alias("source"), F.col("change_id").alias("record_id"),
        _reasons((F.col("status").isNotNull() & ~F.col("status").isin(*CASE_STATUSES), "status_invalid"))
        .alias("reasons"))
    out = acc.unionByName(adds).unionByName(ups)
    return out.select("source", "record_id", (F.size("reasons") == 0).alias("valid"), "reasons")


# ---- account requests -------------------------------------------------------------------------

def clean_account_add(adds: DataFrame) -> DataFrame:
    return adds.select(
        "*", sanitize_text(F.coalesce("username", F.lit("")), 50).alias("_username"),
        sanitize_text(F.coalesce("assigned_area", F.lit("")), 50).alias("_area"),
        F.coalesce("role", F.lit("Inspector")).alias("_role"))


def new_user_rows(adds: DataFrame) -> DataFrame:
    return adds.select(
        F.col("new_u_id").alias("u_id"), F.col("_username").alias("username"), F.col("_role").alias("role"),
        F.col("_area").alias("assigned_area"), F.lit(0).cast("int").alias("login_attempts"),
        F.lit(None).cast("timestamp").alias("locked_until"), F.lit(None).cast("timestamp").alias("last_login"),
        F.col("requested_at").alias("created_at"))


def _number_new(adds: DataFrame, users: DataFrame) -> DataFrame:
    top = users.agg(F.coalesce(F.max("u_id"), F.lit(0)).cast("long").alias("_top"))
    ranked = with_positions(adds, [F.col("requested_at"), F.col("req_id")], position_col="_rank")
    return ranked.crossJoin(F.broadcast(top)).withColumn("new_u_id", F.col("_top") + F.col("_rank") + 1) \
        .drop("_top", "_rank")


def insert_missing(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Inserted rows only: the first request for each new, non-empty username."""
    adds = clean_account_add(requests.where(F.col("op") == F.lit("add")))
    adds = adds.where(F.col("_username") != F.lit(""))
    key = F.struct("requested_at", "req_id")
    first = adds.groupBy("_username").agg(F.min_by(F.col("req_id"), key).alias("req_id"))
    fresh = adds.join(first, ["_username", "req_id"]).join(
        users.select(F.col("username").alias("_username")), "_username", "left_anti")
    return new_user_rows(_number_new(fresh, users)).select(*USERS.fieldNames())


@dataclass
class AccountBatch:
    users: DataFrame
    audit: DataFrame


def apply_account_requests(users: DataFrame, requests: DataFrame, audit: DataFrame) -> AccountBatch:
    """Apply add, delete and unlock requests in (requested_at, req_id) order.

    A request acts only when its actor is an Admin that exists at that moment,
    and deletes can remove admins, so effectiveness feeds back on itself. The
    effective adds and deletes are found as a fixpoint: each round recomputes
    them from the previous round's, and the rounds stop when both sets repeat.
    A request depends only on earlier ones, so they always do.
    Every round is a handful of joins over the request batch."""
    req = with_positions(requests, [F.col("requested_at"), F.col("req_id")], position_col="pos")
    req = clean_account_add(req)
    content_ok = (F.col("_username") != F.lit("")) & F.col("_role").isin(*ROLES)
    base_users = users.select("u_id", "username", "role", F.lit(-1).cast("long").alias("born"))
    top = users.agg(F.coalesce(F.max("u_id"), F.lit(0)).cast("long").alias("_top"))
    spark = requests.sparkSession
    eff_add = spark.createDataFrame([], "req_id long, pos long, new_u_id long, username string, role string")
    eff_del = spark.createDataFrame([], "target long, dpos long")
    while True:
        people = base_users.unionByName(eff_add.select(
            F.col("new_u_id").alias("u_id"), "username", "role", F.col("pos").alias("born")))
        deaths = eff_del.groupBy("target").agg(F.min("dpos").alias("death"))
        alive = people.join(deaths, people["u_id"] == deaths["target"], "left").drop("target")
        actor = alive.where(F.col("role") == F.lit("Admin")).select(
            F.col("u_id").alias("_aid"), F.col("born").alias("_aborn"), F.col("death").alias("_adeath"))
        r = req.join(actor, req["acting_user_id"] == actor["_aid"], "left")
        r = r.withColumn("actor_ok", F.coalesce(
            F.col("_aid").isNotNull() & (F.col("_aborn") < F.col("pos")) &
            (F.col("_adeath").isNull() | (F.col("_adeath") > F.col("pos"))), F.lit(False))) \
            .drop("_aid", "_aborn", "_adeath")
        # Adds: the username must not belong to anyone alive at that moment.
        taken = alive.select(F.col("username").alias("_un"), F.col("born").alias("_b"), F.col("death").alias("_d"))
        adds = r.where((F.col("op") == F.lit("add")) & F.col("actor_ok") & content_ok)
        clash = adds.join(taken, (adds["_username"] == taken["_un"]) & (taken["_b"] < adds["pos"]) &
                          (taken["_d"].isNull() | (taken["_d"] > adds["pos"])), "left_semi")
        adds = adds.join(clash.select("req_id"), "req_id", "left_anti")
        ranked = with_positions(adds.select("req_id", "pos", F.col("_username").alias("username"),
                                            F.col("_role").alias("role")), [F.col("pos")], position_col="_rank")
        new_add = ranked.crossJoin(F.broadcast(top)).select(
            "req_id", "pos", (F.col("_top") + F.col("_rank") + 1).alias("new_u_id"), "username", "role")
        # Deletes: the first delete of a living target by a valid actor that is not the target.
        born = people.select(F.col("u_id").alias("target"), F.col("born").alias("_tborn"))
        dels = r.where((F.col("op") == F.lit("delete")) & F.col("actor_ok") &
                       (F.col("target_u_id") != F.col("acting_user_id"))).select(
            F.col("target_u_id").alias("target"), F.col("pos").alias("dpos"))
        dels = dels.join(born, "target").where(F.col("_tborn") < F.col("dpos"))
        new_del = dels.groupBy("target").agg(F.min("dpos").alias("dpos"))
        new_add, new_del = new_add.checkpoint(), new_del.checkpoint()
        same = (new_add.exceptAll(eff_add).isEmpty() and eff_add.exceptAll(new_add).isEmpty()
                and new_del.exceptAll(eff_del).isEmpty() and eff_del.exceptAll(new_del).isEmpty())
        eff_add, eff_del = new_add, new_del
        if same:
            break
    return _finish_accounts(users, req, r, eff_add, eff_del, audit)


def _finish_accounts(users, req, r, eff_add, eff_del, audit) -> AccountBatch:
    added = eff_add.join(req.select("req_id", "requested_at", "_area"), "req_id").select(
        F.col("new_u_id").alias("u_id"), "username", "role", F.col("_area").alias("assigned_area"),
        F.lit(0).cast("int").alias("login_attempts"), F.lit(None).cast("timestamp").alias("locked_until"),
        F.lit(None).cast("timestamp").alias("last_login"), F.col("requested_at").alias("created_at"))
    everyone = users.select(*USERS.fieldNames()).unionByName(added)
    births = users.select(F.col("u_id").alias("target"), F.lit(-1).cast("long").alias("_born")).unionByName(
        eff_add.select(F.col("new_u_id").alias("target"), F.col("pos").alias("_born")))
    deaths = eff_del.select("target", F.col("dpos").alias("_death"))
    unlocks = r.where((F.col("op") == F.lit("unlock")) & F.col("actor_ok")).select(
        F.col("target_u_id").alias("target"), F.col("pos").alias("upos"))
    unlocks = unlocks.join(births, "target").join(deaths, "target", "left").where(
        (F.col("_born") < F.col("upos")) & (F.col("_death").isNull() | (F.col("_death") > F.col("upos"))))
    unlocked = unlocks.select(F.col("target").alias("u_id")).distinct().withColumn("_unlocked", F.lit(True))
    nxt = everyone.join(deaths.select(F.col("target").alias("u_id")), "u_id", "left_anti") \
        .join(unlocked, "u_id", "left")
    nxt = nxt.select(
        "u_id", "username", "role", "assigned_area",
        F.when(F.col("_unlocked"), F.lit(0)).otherwise(F.col("login_attempts")).cast("int").alias("login_attempts"),
        F.when(F.col("_unlocked"), F.lit(None).cast("timestamp")).otherwise(F.col("locked_until")).alias("locked_until"),
        "last_login", "created_at")
    effective = eff_add.select("req_id").unionByName(
        r.join(eff_del, (r["target_u_id"] == eff_del["target"]) & (r["pos"] == eff_del["dpos"]), "left_semi")
        .select("req_id")).unionByName(
        r.where((F.col("op") == F.lit("unlock")) & F.col("actor_ok")).join(
            unlocks.select(F.col("upos").alias("pos")), "pos", "left_semi").select("req_id"))
    eff = effective.distinct().withColumn("_eff", F.lit(True))
    rows = r.join(eff, "req_id", "left").select(
        "requested_at", "req_id", F.col("acting_user_id").alias("user_id"),
        F.upper(F.concat(F.coalesce("op", F.lit("")), F.lit("_USER"))).alias("action"),
        F.lit("Users").alias("table_affected"), F.lit("unknown").alias("ip_address"),
        F.when(~F.col("actor_ok"), F.lit("FORBIDDEN")).when(F.col("_eff"), F.lit("SUCCESS"))
        .otherwise(F.lit("FAILED")).alias("status"), F.col("requested_at").alias("logged_at"))
    names = users.select(F.col("u_id").alias("user_id"), F.col("username"))
    rows = rows.join(names, "user_id", "left")
    top = audit.agg(F.coalesce(F.max("log_id"), F.lit(0)).cast("long").alias("_top"))
    ranked = with_positions(rows, [F.col("requested_at"), F.col("req_id")], position_col="_rank")
    audit_new = ranked.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_rank") + 1).alias("log_id"), "user_id", "username", "action", "table_affected",
        "ip_address", "status", "logged_at")
    return AccountBatch(nxt.select(*USERS.fieldNames()), audit_new)
