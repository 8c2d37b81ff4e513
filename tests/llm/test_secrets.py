"""Secret scans against plain expressions over the whole text. All credentials are made up for the tests."""

import re

from hypothesis import given, settings, strategies as st

from sheetload.llm import secrets as S

PLAIN = {
    "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 16),
    "hex": (r"[0-9a-f]+", 0, 0, 32),
}
PARTS = ["password", "PassWord", "secret", "token", "api_key", "APIKEY", " ", ": ", "=", '"', "'", "é", "İ", "ſecret", "AKIA", "\n",
         "ABCDEF0123456789", "abcdef0123456789", "0123", "f", "g", "deadbeefdeadbeef", "token=token=secret:", "😀"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_spans_are_those_of_plain_expressions(text):
    plain = [(found.start(), kind, found.end()) for kind, (pattern, flags, group, least) in PLAIN.items()
             for found in re.finditer(pattern, text, flags) if len(found[group]) >= least]
    plain.sort(key=lambda x: (x[0], S.BASE.index(x[1])))
    assert S.find_spans(text.encode()) == [(kind, start, end) for start, kind, end in plain]


def test_tokens_with_a_checksum_count_if_it_is_right():
    body = b"madeUpForThisTest0123456789abc"
    good = body + S.checksum(body)
    wrong = good[:-1] + (b"0" if good[-1:] != b"0" else b"1")
    text = b"ghp_" + good + b" npm_" + good + b" ghp_" + wrong + b" npm_" + good + b"x"
    assert [kind for kind, _, _ in S.find_spans(text)] == ["github", "npm"]


def test_table_with_odd_rows(spark):
    long = "ab " * 400_000 + "token: 12345678"
    rows = [(1, "é token=abcdefgh", 5), (1, "é token=abcdefgh", 5), (2, None, 5), (3, "", 5), (None, long, 5)]
    found = S.with_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets int")).collect()
    assert sorted(((r.doc_id or 0), [tuple(s) for s in r.secrets]) for r in found) == [
        (0, [("assign", 1_200_000, 1_200_015)]), (1, [("assign", 2, 16)]), (1, [("assign", 2, 16)]), (2, []), (3, [])]
    assert S.with_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
