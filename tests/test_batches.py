"""The ordered batch jobs give what a change-by-change replay gives, on the regular and odd data."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.replay import replay_account_requests
from wardlens.operators import accounts
from wardlens.plans import tables as plans
from wardlens.sources.tables import read_table



def key(fill: bytes = b"k") -> bytes:
    """A made-up 32-byte key for the test."""
    return fill * 32


def _pd(spark, d, name):
    return read_table(spark, d, name).toPandas()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_account_batch_matches_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    batch = accounts.apply_account_requests(read_table(spark, d, "portal_users"),
                                            read_table(spark, d, "account_requests"),
                                            read_table(spark, d, "audit_log"))
    got = batch.users.toPandas().sort_values("u_id").reset_index(drop=True)
    want = replay_account_requests(_pd(spark, d, "portal_users"), _pd(spark, d, "account_requests"))
    want = want.sort_values("u_id").reset_index(drop=True)
    assert list(got.u_id) == list(want.u_id)
    for col in ("username", "role", "assigned_area", "login_attempts"):
        assert list(got[col].fillna("<null>")) == list(want[col].fillna("<null>")), col
    assert list(got.locked_until.isna()) == list(want.locked_until.isna())
    assert batch.audit.count() == read_table(spark, d, "account_requests").count()


DETAILS = "detail_id long, case_id long, full_story string, suspect_info string, evidence_notes string, is_encrypted int"


def test_a_second_run_applies_only_new_changes(spark, small_dir, scratch):
    """Half of the requests arrive first; a run without new ones changes nothing, and the end is that of a single run."""
    names = ("crime_cases", "case_details", "portal_users", "audit_log")
    for name in names:
        os.makedirs(f"{scratch}/in", exist_ok=True)
        os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/in/{name}.parquet")
    changes = read_table(spark, small_dir, "case_changes").checkpoint()
    middle = changes.selectExpr("percentile(unix_micros(changed_at), 0.5)").first()[0]
    early = F.unix_micros("changed_at") <= middle
    changes.where(early).write.parquet(f"{scratch}/in/case_changes.parquet")

    def run(state="state"):
        return plans.apply_case_changes(spark, f"{scratch}/in", f"{scratch}/{state}", key())

    first, again = run(), run()
    assert len(plans.finished_batches(spark, f"{scratch}/state")) == 1
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    changes.where(~early).write.mode("append").parquet(f"{scratch}/in/case_changes.parquet")
    later, at_once = run(), run("other")
    assert later.exceptAll(at_once).isEmpty() and at_once.exceptAll(later).isEmpty()
    done = plans.finished_batches(spark, f"{scratch}/state")
    audit = spark.read.parquet(*[f"{path}/audit_log" for path in done])
    assert audit.count() == audit.select("log_id").distinct().count() == changes.select("change_id").distinct().count()
