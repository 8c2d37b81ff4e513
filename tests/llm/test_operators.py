"""Each training-text operator against a plain version, on small made-up tables with odd rows."""

import base64
import os
import random
import re
import time
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from sheetload.llm import articles, bpe, exact, languages, packing, passages, shards, simhash, sketches, token_files

WORDS = "stone river garden window bright morning quiet letter travel music yellow paper winter table ocean market".split()
SCHEMA = "doc_id long, text string, file string, c0 int"
ODD = [None, "", " \n\t ", "one", "a'b !'s can't  \n\n x", "é\x85日本 \x1c!\x1c", "z" * 3000, "ab" * 4000, "tick " * 5000]


def some_text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: odd ones, exact copies, near copies and others."""
    base = some_text(0, 400).split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (3, 200, 390)]
    return ODD + ODD[:4] + [" ".join(base)] * 3 + near + [some_text(i, 120) for i in range(1, 20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, text, "same name as a locator", i) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None), (3, "", "id again", 1)], SCHEMA)


def test_simhash_groups_equal_all_pairs(docs):
    rows = simhash.near_duplicates(docs, 4, 4).collect()
    assert len(rows) == docs.count()
    ids = [(r.doc_id, int(r.fingerprint, 16)) for r in rows]
    group = list(range(len(ids)))
    for i, j in combinations(range(len(ids)), 2):
        if (ids[i][1] ^ ids[j][1]).bit_count() <= 4:
            group = [group[i] if g == group[j] else g for g in group]
    for row, g in zip(rows, group):
        assert row.component_id == min((i for (i, _), h in zip(ids, group) if h == g and i is not None), default=None)
    kept = simhash.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_simhash_votes():
    text = "A b\tC d\x0bé A b c d"
    words = "a b c d é a b c d".split()
    votes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(6)]
    assert simhash.simhash(text, 4) == sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > 6)
    assert simhash.simhash("Aa b", 4) == xxhash.xxh64_intdigest("aa b", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0


def test_search_plan_finds_every_near_fingerprint():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    for max_bits in (1, 3, 4, 6):
        plan = simhash.plan_search(bits.T @ bits, len(prints), max_bits)
        for x in map(int, prints[:60]):
            y = x
            for b in rng.choice(64, max_bits, replace=False):
                y ^= 1 << int(b)
            assert any((x ^ y) & mask & (1 << 64) - 1 in [f & (1 << 64) - 1 for f in flips] for mask, flips in plan)


def test_large_groups_are_linked_as_all_pairs_are():
    rng = np.random.default_rng(0)
    prints = np.unique(np.uint64(0xF0F0) ^ (np.uint64(1) << rng.integers(0, 40, (300, 3), dtype=np.uint64)).sum(axis=1, dtype=np.uint64))
    a, b = simhash.link_groups(np.zeros(len(prints), int), prints, 2)
    assert len(a) < len(prints)

    def roots(pairs):
        root = {int(x): int(x) for x in prints}
        for x, y in pairs:
            old, new = root[int(x)], root[int(y)]
            root = {k: new if v == old else v for k, v in root.items()}
        return sorted(sorted(k for k, v in root.items() if v == r) for r in set(root.values()))

    assert roots(zip(a, b)) == roots((x, y) for x, y in combinations(prints, 2) if int(x ^ y).bit_count() <= 2)


def test_exact_duplicates(docs):
    for digest in (exact.sha256, lambda text: F.unhex(F.hex(F.length(text) % 3))):  # the second makes texts collide
        rows = {}
        for r in exact.exact_duplicates(docs, digest).join(docs, "doc_id").collect():
            rows.setdefault(r.text or "", set()).add((r.keep_id, r.group_size))
        expected = {}
        for r in docs.collect():
            expected.setdefault(r.text or "", []).append(-1 if r.doc_id is None else r.doc_id)
        for text, ids in expected.items():
            if 3 not in ids and -1 not in ids:
                assert rows[text] == {(max(ids), len(ids))}
    kept = exact.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(expected)


def test_duplicates_across_two_tables(spark, scratch):
    for name, ids in (("a", (1, 2)), ("b", (3, 4))):
        spark.createDataFrame([(i, "odd" if i % 2 else f"even {i}") for i in ids], "doc_id long, text string").write.parquet(f"{scratch}/{name}")
    both = spark.read.parquet(f"{scratch}/a").union(spark.read.parquet(f"{scratch}/b"))
    assert sorted(r.doc_id for r in exact.without_duplicates(both).collect()) == [2, 3, 4]


def test_byte_pairs_match_the_library(docs):
    raw = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [r.text or "" for r in docs.collect()]
    found = bpe.encode_documents(docs, raw).collect()
    assert sorted(r.ids for r in found) == sorted(map(library.encode_ordinary, texts))
    assert sorted(bytes(r.decoded) for r in found) == sorted(t.encode() for t in texts)
    pick = random.Random(1)
    more = ["".join(pick.choice("aabst'''!. \n\t\x1cé日1") for _ in range(30)) for _ in range(2000)]
    assert [x.tolist() for x in bpe.codec(raw).encode(more)] == [library.encode_ordinary(t) for t in more]


def test_long_words_are_encoded_in_seconds():
    """Words of 100,000 letters, digits and signs: random ones, of few letters, and of one."""
    pick, file = random.Random(4), Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(file), special_tokens={})
    letters = ["abcdefghijklmnopqrstuvwxyz", "ACGT", "éöß日本語", "z", "0123456789", "+-*/=#"]
    texts = ["".join(pick.choices(some, k=100_000)) for some in letters]
    began = time.process_time()
    found = bpe.codec(file).encode(texts)
    assert time.process_time() - began < 60
    assert [ids.tolist() for ids in found] == [library.encode_ordinary(text) for text in texts]


def test_token_files_hold_the_library_ids(spark, docs, scratch):
    from tokenizers import Tokenizer

    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(str(file))
    rows = docs.where("doc_id is not null")
    token_files.write_token_files(rows, file.read_text(encoding="utf-8"), 2, scratch + "/tokens", file_tokens=3000)
    start, found = 0, token_files.read_token_files(spark, scratch + "/tokens").orderBy("doc_id", "start").collect()
    expected = {}
    for r in rows.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        expected.setdefault(r.doc_id, []).append(zlib.crc32(np.array(ids, "<u4").tobytes()))
    for r in found:
        assert r.start == start
        start += len(r.ids) // 4
        expected[r.doc_id].remove(zlib.crc32(r.ids))
    assert not any(expected.values())


@pytest.mark.parametrize("values", [[], [0], [5, 5, 70_000, 2**32 - 1 >> 8], list(range(70_000)) + [1, 1]])
def test_packed_ids_round_trip(values):
    ids = np.array(values, np.uint32)
    doc_ids, lengths, back = token_files.unpack_ids(token_files.pack_ids([7, -1], [ids, ids[:1]]))
    assert doc_ids.tolist() == [7, -1] and lengths.tolist() == [len(ids), len(ids[:1])]
    assert back.tolist() == values + values[:1]


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage, own = some_text("passage", 60), [some_text(f"own {i}", 80) for i in range(4)]
    rows = [(1, f"{own[0]} {passage}"), (2, f"é {passage} {own[1]}"), (3, own[2]), (4, None), (5, ""), (None, own[3]), (3, "id again")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, words int")
    found = passages.repeated_passages(docs).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)]
    assert rows[1][1][found[0].start: found[0].end] in passage
    after = {r.words: r.text for r in passages.without_repeats(docs).collect()}
    assert {i: t for i, t in after.items() if i != 1} == {i: r[1] for i, r in enumerate(rows) if i != 1}
    assert own[1] in after[1] and len(after[1]) < len(rows[1][1]) - 200
    assert passages.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("phrase", ["tick", "n/a 0", "one two three", "internationalization internationalization x", "- - yes no"])
def test_passages_that_repeat_a_phrase_are_found(spark, phrase):
    """Made-up table filler between texts that differ."""
    passage = " ".join([phrase] * 60)
    rows = [(i, f"{some_text(i, 50)} {passage} {some_text(-i, 50)}") for i in (1, 2)]
    found, = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (found.doc_id, found.first_doc_id) == (2, 1)
    assert rows[1][1][found.start: found.end] in passage and found.end - found.start > 0.6 * len(passage)


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table, less = shards.slot_table(names, 10007), shards.slot_table(names[:-1], 10007)
    assert max(np.bincount(table)) - min(np.bincount(table)) <= 1
    assert sum(a != b for a, b in zip(table, less)) < 0.25 * len(table)
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, slot string")
    placed = shards.with_shard(rows, ["doc_id"], names).collect()
    assert len(placed) == 3 and all(r.shard in names for r in placed)
    with pytest.raises(ValueError):
        shards.slot_table(names, 10)


def test_whole_rows_are_on_the_shard_of_their_slot(spark, docs, tmp_path):
    names = [f"s{i}" for i in range(5)]
    shards.write_shards(docs, ["doc_id"], names, str(tmp_path / "shards"), 101)
    held = spark.read.parquet(str(tmp_path / "shards"))
    table = shards.slot_table(names, 101)
    assert all(r.shard == names[table[r.slot]] for r in held.select("slot", "shard").collect())
    assert held.select(docs.columns).exceptAll(docs).count() == 0 and held.count() == docs.count()


def test_packing_keeps_all_and_obeys_conflicts(spark):
    pick = random.Random(0)
    rows = [(i, pick.choice([0, 3, 50, 90, 100, 250]), pick.choice(["hot", "a", "b", None]), i % 7) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, size int, source string, cluster int")
    pieces = packing.pack(docs, 100, rack=120).collect()
    by_id = {r[0]: r for r in rows}
    used, sizes = {}, {}
    for p in pieces:
        used.setdefault((p.rack, p.sequence), []).append(p)
        sizes[p.doc_id] = sizes.get(p.doc_id, 0) + p.size
    assert sizes == {**{r[0]: r[1] for r in rows}, None: 0}
    for held in used.values():
        assert sum(p.size for p in held) <= 100
        assert len({p.place for p in held if p.size}) == sum(p.size > 0 for p in held)
        for column in (2, 3):
            values = [by_id[p.doc_id][column] for p in held if p.doc_id in by_id and by_id[p.doc_id][column] is not None]
            assert len(values) == len(set(values))
    assert packing.pack(docs.limit(0), 100).count() == 0


def test_fingerprints_recover_differing_paragraphs(spark):
    lines = [f"paragraph {i}" for i in range(400)]
    pairs = [(lines[:10], lines[:8] + lines[20:23]), (lines[:200], lines[100:400]), ([], []), ([], lines[:2]), (lines[:3] * 2, lines[:3])]
    rows = [(i, "\n".join(a), "\n".join(b) or None) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, a string, b string").select(
        "i", *(sketches.paragraph_keys(F.col(c)).alias(c) for c in "ab"))
    df = df.select("*", *(sketches.sketch(F.col(c)).alias(c * 2) for c in "ab"))
    columns = [*map(F.col, ("a", "b", "aa", "bb"))]
    for r in df.select("i", "a", "b", sketches.differing_keys(*columns).alias("d"), sketches.likeness(*columns).alias("near")).collect():
        a, b = set(r.a), set(r.b)
        assert {(x.n, x.key) for x in r.d} == {(1, k) for k in a - b} | {(-1, k) for k in b - a}
        assert r.near == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>Only &amp; this", "Only & this"),
    ("<html><nav><a href=x>Menu</a></nav><header>Site</header><div class='sidebar'>Side, with, many, commas</div><main><h1>Title</h1>"
     "<p>First, <b>bo</b>ld\n line<p>Second.<div class=comments><p>Reader, writes, much</p></div></main>"
     "<form><input>Send</form><script>var a='<p>x</p>'</script><footer>End</footer>", "Title First, bold line Second."),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep")])
def test_main_text(page, text):
    assert articles.main_text(page) == text


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>", "<div>{}</div>", "{}"])
def test_main_text_keeps_short_parts_beside_long_ones(around):
    long = "".join(f"<p>{some_text(i, 30)}, so, it goes.</p>" for i in range(40))
    parts = ["<h1>Title</h1>", f"<div>{long}</div>", "<h3>Next</h3>", "<section><p>Short.</p></section>", "<ul><li>One<li>Two</ul>",
             "<table><tr><td>Cell</table>"]
    if "article" in around:
        parts[0] = f"<header>{parts[0]}</header>"
    menu = "<div><a href=a>Home</a> <a href=b>News</a> <a href=c>Contact</a></div>"
    page = f"<html><body>{menu}{around.format(''.join(parts))}<footer>End</footer></body></html>"
    assert articles.main_text(page) == " ".join(re.sub("<[^>]*>", " ", "".join(parts)).split())


PROSE = "".join(f"<p>{some_text(i, 30)}, so, it goes.</p>" for i in range(5))


@pytest.mark.parametrize("page, text", [
    *((f"<body><nav><a href=x>Menu</a></nav><div class='{names}'><article><h1>Title</h1>{PROSE}</article><div class=sidebar>Side</div></div></body>",
       "Title {}") for names in ("page has-sidebar", "layout no-sidebar", "elementor-widget-container", "layout sidebar-right", "content-widget")),
    (f"<body><form action=/><div class=search><input>Find</div><article><h1>Title</h1>{PROSE}</article></form></body>", "Title {}"),
    (f"<form id=aspnet><div>{PROSE}</div></form>", "{}"),
    (f"<main>{PROSE}<article class=comment><p>I, for one, agree, {'very, ' * 400} much.</p></article></main>", "{}"),
    (f"<body class=comments-open><header>Site</header><div class=post><header><h1>Title</h1></header>{PROSE}</div></body>", "Title {}"),
    (f"<div id=page><header class=site-header><h1>Site</h1></header><div class=post><header class=entry-header><h1>Title</h1></header>"
     f"<div class=entry-content>{PROSE}</div></div></div>", "Title {}"),
    (f"<article><p>Short.</p></article><div class=sidebar>{PROSE}</div><form>{PROSE}</form>", "Short.")])
def test_main_text_stays_in_wrappers_named_after_furniture(page, text):
    assert articles.main_text(page) == text.format(" ".join(re.sub("<[^>]*>", " ", PROSE).split()))


def test_languages_are_learned_from_labels(spark):
    """Made-up languages: syllables that differ by code."""
    parts = {"es": "cion dad mente ar", "fr": "eau tion ment oux", "de": "sch ung keit ich", "xx": "qap zim wok"}
    pick = random.Random(0)
    rows = [(i, " ".join(pick.choice(parts[c].split()) + pick.choice("aeiou") for _ in range(40)), c)
            for i, c in enumerate([*parts] * 20)]
    docs = spark.createDataFrame([*rows, (900, None, "es"), (901, "12 !", "fr"), (902, rows[0][1], None)], "doc_id long, text string, lang string")
    model = languages.learn(docs, F.col("doc_id") % 5 != 0)
    found = languages.with_language(docs, model).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert [r.lang_pred for r in found if r.doc_id >= 900] == ["und", "und", "es"]
    assert all(0 <= r.score <= 1 for r in found)
    assert languages.learn(docs.limit(0), F.lit(True)).predict("text") == ("und", 0.0)


def test_token_files_of_one_task_are_read_in_order_beyond_a_thousand(spark, scratch):
    """Every document is a file of its own; from the thousandth on, names no longer sort like numbers."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    docs = spark.createDataFrame([(i, "word " * (i % 7)) for i in range(2300)], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, tokenizer, 2, f"{scratch}/tokens", file_tokens=1)
    files = [name for name in os.listdir(f"{scratch}/tokens") if name.startswith("part-")]
    assert len(files) == 2300 and any("-c1000" in name for name in files)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    sizes = [len(r.ids) // 4 for r in rows]
    assert [r.start for r in rows] == [sum(sizes[:i]) for i in range(len(rows))]
