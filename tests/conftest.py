"""Shared fixtures: one local Spark session, the data folders and DuckDB views over them."""

from __future__ import annotations

import base64
import os
import tempfile

import duckdb
import pytest

from wardlens.plans.tables import KEY_CONF
from wardlens.session import build_session, ensure_checkpoint_dir

PORTAL_TABLES = ("incident_reports", "area_centroids", "area_aliases", "crime_cases", "case_details",
                 "case_changes", "portal_users", "account_requests", "audit_log", "api_requests",
                 "chat_messages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # A made-up key for the tests' case details.
    session.conf.set(KEY_CONF, base64.b64encode(b"0123456789abcdef").decode())
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="wardlens-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PORTAL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="wardlens-test-", dir="/tmp")
