"""Table-maintenance and access jobs over the portal's operational tables.

Snapshots are never written over the tables being read: every job that
produces a next snapshot writes it to a new folder under the session's shared
folder and returns it read back from there.
"""

from __future__ import annotations

import base64

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import access, accounts, history, tables
from wardlens.session import child_dirs, new_version, work_path
from wardlens.sources.tables import read_table, table_exists, table_stamp
from wardlens.streaming.lockouts import login_lockouts_batch

#: Spark hides settings with "secret" in their name from its logs.
KEY_CONF = "spark.wardlens.details.secret"
EXAMPLE_VIEWER = 2


def details_key(spark: SparkSession, key: bytes | None = None) -> bytes:
    """``key`` or, without one, the session's key for case-detail texts: base64 of 16, 24 or 32 bytes in the setting
    ``spark.wardlens.details.secret``. Texts stored under a key that nobody keeps are lost, so none is made up here."""
    configured = spark.conf.get(KEY_CONF, None)
    if key is None and not configured:
        raise ValueError(f"no key for case details: pass one or set {KEY_CONF}")
    key = key if key is not None else base64.b64decode(configured)
    if len(key) not in (16, 24, 32):
        raise ValueError("the details key must be 16, 24 or 32 bytes")
    return key


def _read(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def visible_cases_job(spark: SparkSession, data_dir: str, viewer_id: int = EXAMPLE_VIEWER) -> DataFrame:
    return accounts.visible_cases(_read(spark, data_dir, "crime_cases"), _read(spark, data_dir, "portal_users"),
                                  viewer_id)


def user_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.user_directory(_read(spark, data_dir, "portal_users"))


def recent_audit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.recent_audit_log(_read(spark, data_dir, "audit_log"))


def table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    present = {}
    for name in ("crime_cases", "case_details", "portal_users", "audit_log"):
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        present[name] = spark.read.parquet(path) if table_exists(spark, path) else None
    return accounts.table_counts(present)


def validate_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming requests and write valid and rejected ones apart."""
    out = work_path(spark, "validate_records", fresh=True)
    checked = _write(accounts.validate_records(_read(spark, data_dir, "account_requests"),
                                               _read(spark, data_dir, "case_changes")), f"{out}/all")
    checked.where("valid").write.parquet(f"{out}/valid")
    checked.where("NOT valid").write.parquet(f"{out}/rejected")
    return checked


def append_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.append_cases(_read(spark, data_dir, "crime_cases"), _read(spark, data_dir, "case_changes"),
                               _read(spark, data_dir, "portal_users"))


def update_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.update_cases(_read(spark, data_dir, "crime_cases"), _read(spark, data_dir, "case_changes"),
                               _read(spark, data_dir, "portal_users"))


def delete_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_path(spark, "delete_cascade", fresh=True)
    cases, details = tables.delete_cascade(
        _read(spark, data_dir, "crime_cases"), _read(spark, data_dir, "case_details"),
        _read(spark, data_dir, "case_changes"), _read(spark, data_dir, "portal_users"))
    cases.write.parquet(f"{out}/crime_cases")
    return _write(details, f"{out}/case_details")


def upsert_case_details_job(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    out = work_path(spark, "upsert_case_details", fresh=True)
    key = details_key(spark, key)
    stored, _ = tables.upsert_case_details(
        _read(spark, data_dir, "case_details"), _read(spark, data_dir, "case_changes"),
        _read(spark, data_dir, "portal_users"), key)
    written = _write(stored, f"{out}/case_details")
    return tables.readable_details(written, key)


def protect_case_details_job(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Store plain detail texts encrypted under the caller's key and return the read view."""
    out = work_path(spark, "protect_case_details", fresh=True)
    key = details_key(spark, key)
    details = _read(spark, data_dir, "case_details")
    stored = _write(tables.protect_details(details, key), f"{out}/case_details")
    # Rows encrypted before this run keep their is_encrypted flag and open only under their own key.
    return tables.readable_details(stored, key)


def rotate_details_key(details: DataFrame, old_key: bytes, new_key: bytes) -> DataFrame:
    """Write ``details`` under ``new_key`` to a new folder, and the rows that ``old_key`` cannot open apart.

    Returns every row's outcome and its texts as they read with the new key."""
    spark = details.sparkSession
    out = work_path(spark, "rotate_details_key", fresh=True)
    stored = _write(tables.rotate_details(details, details_key(spark, old_key), details_key(spark, new_key)),
                    f"{out}/case_details")
    stored.where(F.col("outcome") == "unreadable").write.parquet(f"{out}/unreadable")
    coded = stored.withColumn("is_encrypted", F.coalesce("is_encrypted", F.lit(1)))
    return tables.readable_details(coded, new_key, "outcome")


def append_audit_log_job(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    new_rows = tables.append_audit_log(_read(spark, data_dir, "audit_log"), _read(spark, data_dir, "case_changes"),
                                       _read(spark, data_dir, "portal_users"))
    target = audit_path or work_path(spark, "audit_log_appended", fresh=True)
    new_rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def insert_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.insert_missing(_read(spark, data_dir, "portal_users"), _read(spark, data_dir, "account_requests"))


def finished_batches(spark: SparkSession, state_dir: str) -> list[str]:
    """The folders of the batches applied so far, oldest first. A batch counts once its change ids are recorded."""
    return sorted(path for path, _ in child_dirs(spark, state_dir) if table_exists(spark, f"{path}/applied_change_ids/_SUCCESS"))


def apply_case_changes(spark: SparkSession, data_dir: str, state_dir: str, key: bytes | None = None) -> DataFrame:
    """Bring the case tables up to date with the change requests in ``data_dir`` and return the case table.

    Each run writes new tables, its audit rows and rejected changes, and last the ids it applied, to a new folder under
    ``state_dir``. The next run starts from there and applies only requests that are not recorded yet, so a restart or
    a replay applies none twice, and an unfinished folder counts for nothing."""
    done = finished_batches(spark, state_dir)

    def current(name: str) -> DataFrame:
        return spark.read.parquet(f"{done[-1]}/{name}") if done else _read(spark, data_dir, name)

    changes, applied, audit = _read(spark, data_dir, "case_changes"), None, _read(spark, data_dir, "audit_log")
    if done:
        applied = spark.read.parquet(*[f"{path}/applied_change_ids" for path in done])
        if changes.join(applied, "change_id", "left_anti").isEmpty():
            return current("crime_cases")
        audit = audit.unionByName(spark.read.parquet(*[f"{path}/audit_log" for path in done]))
    # Ids of deleted cases are not given out again, so new ones are numbered above every id seen so far.
    numbered = _read(spark, data_dir, "crime_cases").select("case_id")
    for path in done:
        numbered = numbered.unionByName(spark.read.parquet(f"{path}/new_case_ids"))
    batch = tables.apply_case_changes(current("crime_cases"), current("case_details"), changes,
                                      _read(spark, data_dir, "portal_users"), details_key(spark, key), audit, applied,
                                      numbered)
    out = new_version(state_dir)
    batch.details.write.parquet(f"{out}/case_details")
    batch.rejected.write.parquet(f"{out}/rejected_changes")
    batch.audit.write.parquet(f"{out}/audit_log")
    batch.new_case_ids.write.parquet(f"{out}/new_case_ids")
    cases = _write(batch.cases, f"{out}/crime_cases")
    batch.applied_ids.write.parquet(f"{out}/applied_change_ids")
    return cases


def apply_case_changes_job(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    state = table_stamp(spark, data_dir, "crime_cases", "case_details", "portal_users")
    return apply_case_changes(spark, data_dir, work_path(spark, "case_tables", state), key)


def case_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each case stayed open, under investigation or closed, and with whom."""
    return history.case_history(_read(spark, data_dir, "crime_cases"), _read(spark, data_dir, "case_changes"),
                                _read(spark, data_dir, "portal_users"))


def apply_account_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_path(spark, "apply_account_requests", fresh=True)
    batch = accounts.apply_account_requests(_read(spark, data_dir, "portal_users"),
                                            _read(spark, data_dir, "account_requests"),
                                            _read(spark, data_dir, "audit_log"))
    batch.audit.write.mode("append").parquet(f"{out}/audit_log")
    return _write(batch.users, f"{out}/portal_users")


def access_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every account did against its rights; the breaches and hidden changes themselves are written apart."""
    out = work_path(spark, "access_review", fresh=True)
    users, audit = _read(spark, data_dir, "portal_users"), _read(spark, data_dir, "audit_log")
    changes = _read(spark, data_dir, "case_changes")
    breaches = _write(access.breaches(audit, users), f"{out}/breaches")
    hidden = _write(access.hidden_changes(changes, _read(spark, data_dir, "crime_cases"), users), f"{out}/hidden_changes")
    return access.access_review(users, audit, changes, breaches, hidden)


def login_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions that logins opened, with their use; requests outside any session are written apart."""
    requests = _read(spark, data_dir, "api_requests")
    outcomes, _ = login_lockouts_batch(requests, _read(spark, data_dir, "account_requests"),
                                       _read(spark, data_dir, "portal_users"))
    sessions, uncovered = access.login_sessions(outcomes, requests)
    uncovered.write.parquet(f"{work_path(spark, 'login_sessions', fresh=True)}/uncovered_requests")
    return sessions
