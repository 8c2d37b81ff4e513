"""Each stage of the corpus pipeline on documents made up for it: what goes, what is cut and what stays."""

import pytest

import corpus_pipeline as pipeline

from .test_operators import some_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def _table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, text, lang, f"s{i % 3}", len(text or ""), 0.5) for i, text in texts.items()], SCHEMA)


def _stage(spark, stage, docs, scratch):
    """The rows a stage returns, read from files before and after as in a run."""
    docs.write.parquet(f"{scratch}/in")
    docs = spark.read.parquet(f"{scratch}/in")
    found = stage(spark, docs, scratch)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r.score == 0.5 for r in rows)  # a column that stages use, too
    return {r.doc_id: r.text for r in rows}


@pytest.mark.parametrize("lang", ["en", None])
def test_texts_without_letters_go(spark, scratch, lang):
    texts = {i: some_text(i, 30) for i in range(12)}
    odd = {20: None, 21: "", 22: "12 345 --"}
    assert _stage(spark, pipeline.known_language, _table(spark, texts | odd, lang), scratch) == texts


def test_one_of_equal_texts_stays(spark, scratch):
    texts = {1: "a b", 2: "a b", 3: "a  b", 4: None, 5: "", 6: "a b"}
    assert sorted(_stage(spark, pipeline.distinct_texts, _table(spark, texts), scratch)) == [3, 5, 6]


def test_one_of_near_copies_stays(spark, scratch):
    words = some_text(1, 4000).split(" ")
    texts = {i: " ".join(words[:900 * i] + ["changed"] + words[900 * i + 1:]) for i in range(4)} | {9: some_text(2, 400), 10: "short"}
    found = _stage(spark, pipeline.distinct_documents, _table(spark, texts), scratch)
    assert len(found.keys() & {0, 1, 2, 3}) == 1 and found.keys() >= {9, 10}


def test_a_passage_stays_in_its_first_document_only(spark, scratch):
    shared = some_text(3, 150)
    texts = {i: f"{some_text(10 + i, 60)} {shared} {some_text(20 + i, 60)}" for i in range(3)}
    found = _stage(spark, pipeline.distinct_passages, _table(spark, texts | {7: some_text(30, 80)}), scratch)
    middle = " ".join(shared.split(" ")[30:120])
    assert sum(middle in text for text in found.values()) == 1
    assert all(some_text(10 + i, 60)[:200] in found[i] for i in range(3)) and found[7] == some_text(30, 80)


def test_a_run_packs_every_document_that_is_left(spark, scratch):
    texts = {i: some_text(i, 50 + i) for i in range(40)} | {50: some_text(1, 51), 51: None, 52: "..."}
    _table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    placed = {r.doc_id for r in pipeline.run(spark, scratch).collect()}
    assert placed == set(range(40)) - {1} | {50}


def test_an_empty_table_stays_empty(spark, scratch):
    docs = _table(spark, {}).coalesce(1)
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert pipeline.run(spark, scratch).collect() == []
