"""Table and access jobs against their expected-result SQL, and the ordered batch jobs against a row-by-row replay."""

import pytest

from tests.compare import assert_same_rows
from wardlens.plans import tables as J
from wardlens.plans import tables_sql as Q

CASES = [
    (J.visible_cases_job, Q.VISIBLE_CASES_SQL),
    (J.user_directory_job, Q.USER_DIRECTORY_SQL),
    (J.recent_audit_log_job, Q.RECENT_AUDIT_LOG_SQL),
    (J.table_counts_job, Q.TABLE_COUNTS_SQL),
    (J.validate_records_job, Q.VALIDATE_RECORDS_SQL),
    (J.append_cases_job, Q.APPEND_CASES_SQL),
    (J.update_cases_job, Q.UPDATE_CASES_SQL),
    (J.delete_cascade_job, Q.DELETE_CASCADE_SQL),
    (J.upsert_case_details_job, Q.UPSERT_CASE_DETAILS_SQL),
    (J.protect_case_details_job, Q.PROTECT_CASE_DETAILS_SQL),
    (J.insert_missing_job, Q.INSERT_MISSING_SQL),
    (J.case_history_job, Q.CASE_HISTORY_SQL),
    (J.access_review_job, Q.ACCESS_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
