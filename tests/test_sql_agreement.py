"""Jobs compared with DuckDB statements over the same tables at sf0.01."""

import glob
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from sheetload.plans import capture, warehouse

from .conftest import data_dir

CASES = [
    ("url_key", capture.url_key, capture.URL_KEY_SQL),
    ("capture_request_log", capture.capture_request_log, capture.CAPTURE_REQUEST_LOG_SQL),
    ("duplicate_event_report", capture.duplicate_event_report, capture.DUPLICATE_EVENT_REPORT_SQL),
    ("approx_top_endpoints", capture.approx_top_endpoints, capture.APPROX_TOP_ENDPOINTS_SQL),
    ("report_width_profile", warehouse.report_width_profile, warehouse.REPORT_WIDTH_PROFILE_SQL),
    ("target_keys", warehouse.target_keys, warehouse.TARGET_KEYS_SQL),
    ("source_manifest", warehouse.source_manifest, warehouse.SOURCE_MANIFEST_SQL),
    ("target_duplicate_keys", warehouse.target_duplicate_keys, warehouse.TARGET_DUPLICATE_KEYS_SQL),
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, Decimal):
        return str(v.normalize())
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(data_dir("sf0.01"), "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, name, job, sql):
    got = job(spark, data_dir("sf0.01"))
    expected = duck.execute(sql).fetchall()
    assert _bag(r for r in got.collect()) == _bag(expected), name
