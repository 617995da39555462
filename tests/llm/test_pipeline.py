"""Pipeline stages on small rows: missing and repeated ids, texts that pieces cannot restore."""

from __future__ import annotations

import collections

import corpus_pipeline


def test_texts_stay_without_a_doc_id_of_their_own(spark):
    words = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron"]
    texts = [" ".join(words[i:] + words[:i]) + f" {word}{i}" for i, word in enumerate(words)]
    rows = list(zip([None, None, 5, 5, 5, 6, 7, 8], texts, "aaaabbbb"))
    repeats = [(None, texts[5], "b"), (4, texts[6], "b"), (8, texts[7], "b")]
    docs = spark.createDataFrame(rows + repeats, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    want = [*rows[:6], repeats[1], rows[7]]
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(want)
    taken = collections.Counter(map(tuple, corpus_pipeline.mix_sources(spark, kept, "").collect()))
    # source a is taken twice: its target exceeds two passes
    assert {row: n for row, n in taken.items() if row[2] == "a"} == {row: 2 for row in want if row[2] == "a"}


def test_pieces_say_whether_the_text_is_restored(spark):
    docs = spark.createDataFrame([(1, None), (2, "two  words"), (3, "a\u2581b")], "doc_id long, text string")
    coded = corpus_pipeline.encode_pieces(spark, docs, "")
    assert {r["doc_id"]: r["restored"] for r in coded.collect()} == {1: True, 2: True, 3: False}


def test_texts_stay_where_no_language_is_taught(spark):
    docs = spark.createDataFrame([(1, "ein Text", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_all_stages_run_on_whole_tables(spark, small_dir):
    """Every stage reads what the one before it kept, and ends in restorable token ids."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "n_tokens", "ids", "restored"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count() and out.where("NOT restored").count() < out.count() / 10
