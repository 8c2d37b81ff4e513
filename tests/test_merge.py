"""Load modes against golden cases and a row-at-a-time model."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sheetload.operators import merge as M

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2026, 2, 1, tzinfo=timezone.utc)
TARGET = "k int, v string, updated_at timestamp"
SOURCE = "k int, v string, source_file string, row_no bigint"


def _src(spark, rows):
    return spark.createDataFrame([(k, v, "f", i) for i, (k, v) in enumerate(rows)], SOURCE)


def _rows(df):
    return sorted(((r["k"], r["v"], r["updated_at"].replace(tzinfo=None) if r["updated_at"] else None)
                   for r in df.collect()), key=str)


def _naive(t):
    return t.replace(tzinfo=None)


def test_golden_modes(spark):
    target = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (5, "e", T0)], TARGET)
    source = _src(spark, [(2, "b1"), (3, "c1"), (2, "b2"), (3, "c2"), (4, None), (5, "e")])
    now = F.lit(T1).cast("timestamp")
    up = _rows(M.upsert(target, source, ["k"], ["v"], now))
    assert up == sorted([(1, "a", _naive(T0)), (2, "b2", _naive(T1)), (3, "c1", None), (3, "c2", None),
                         (4, None, None), (5, "e", _naive(T1))], key=str)
    cf = _rows(M.merge_on_conflict(target, source, ["k"], ["v"], now))
    assert cf == sorted([(1, "a", _naive(T0)), (2, "b2", _naive(T1)), (3, "c2", _naive(T1)), (4, None, None),
                         (5, "e", _naive(T1))], key=str)
    tr = _rows(M.replace_table(target, source))
    assert len(tr) == 6 and all(r[2] is None for r in tr)


def test_null_keys(spark):
    now = F.lit(T1).cast("timestamp")
    target = spark.createDataFrame([(None, "x", None)], TARGET)
    source = _src(spark, [(None, "y")])
    assert _rows(M.upsert(target, source, ["k"], ["v"], now)) == [(None, "x", None)]
    assert _rows(M.merge_on_conflict(target, source, ["k"], ["v"], now)) == [(None, "x", None), (None, "y", None)]
    split = M.upsert_split(source, target, ["k"]).first()
    assert split["route"] == "unapplied" and split["winner"] is None


def test_conflict_rejects_duplicate_stored_keys(spark):
    import pytest
    target = spark.createDataFrame([(1, "a", None), (1, "b", None)], TARGET)
    source = _src(spark, [(1, "c")])
    with pytest.raises(Exception):
        M.merge_on_conflict(target, source, ["k"], ["v"], F.lit(T1).cast("timestamp")).collect()
    # the key-split upsert updates every stored row of the key instead
    assert _rows(M.upsert(target, source, ["k"], ["v"])) == [(1, "c", None), (1, "c", None)]


def _model_upsert(stored, rows, now):
    keys = {r[0] for r in stored}
    table = [list(r) for r in stored]
    inserts = [r for r in rows if r[0] not in keys]
    for k, v in rows:
        if k in keys and k is not None:
            for t in table:
                if t[0] == k:
                    t[1], t[2] = v, now
    table += [[k, v, None] for k, v in inserts]
    return sorted((tuple(t) for t in table), key=str)


def _model_conflict(stored, rows, now):
    """One INSERT ... ON CONFLICT DO UPDATE statement per incoming row."""
    table = [list(r) for r in stored]
    for k, v in rows:
        hit = [t for t in table if k is not None and t[0] == k]
        if hit:
            hit[0][1], hit[0][2] = v, now
        else:
            table.append([k, v, None])
    return sorted((tuple(t) for t in table), key=str)


keys = st.one_of(st.none(), st.integers(0, 3))
pairs = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c", None])), max_size=6)


@settings(max_examples=15, deadline=None)
@given(stored_keys=st.lists(st.integers(0, 3), max_size=3, unique=True), null_stored=st.booleans(), rows=pairs)
def test_modes_match_row_model(spark, stored_keys, null_stored, rows):
    stored = [(k, f"s{k}", _naive(T0)) for k in stored_keys] + ([(None, "sn", None)] if null_stored else [])
    target = spark.createDataFrame(stored, TARGET)
    source = _src(spark, rows)
    now = F.lit(T1).cast("timestamp")
    got = _rows(M.upsert(target, source, ["k"], ["v"], now))
    assert sorted(got, key=str) == sorted(_model_upsert(stored, rows, _naive(T1)), key=str)
    got = _rows(M.merge_on_conflict(target, source, ["k"], ["v"], now))
    assert sorted(got, key=str) == _model_conflict(stored, rows, _naive(T1))


batches = st.lists(pairs, min_size=1, max_size=4)
