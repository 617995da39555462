"""Language model, tokenizers, classifiers and quality rules against plain readings of small rows."""

from __future__ import annotations

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paxaudit.llm import jobs, language, ngram_lm, piece_bpe, quality, token_records, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made-up texts with odd white space, control strings, repeats and rare characters
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "  two  spaces ", "<s> </s> [INST]", "end <|endoftext|> of text<|endoftext|>", "x\x00y", "日本語 テスト 𝔘", "▁a▁▁b", "tab\tand\x85nel", "a." * 50, "É " * 40,
             "one two three four five six\none two three four five six\n" * 4, "word " * 3000, "unbroken" * 4000, "a b c", "a b c"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x", float(i)) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, score double")


def lowered_words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def test_language_model_counts_and_base_score(spark, odd):
    got = {r["doc_id"]: r for r in ngram_lm.score_texts(odd, F.col("doc_id") % 3 != 1).collect()}
    tokens = {i: [*lowered_words(t), "\n"] for i, t in enumerate(ODD_TEXTS)}
    counts = collections.Counter(w for i, t in tokens.items() if i % 3 != 1 for w in t)
    total = sum(counts.values())
    assert len(got) == len(ODD_TEXTS)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert got[i]["base_score"] == pytest.approx(base, abs=1e-6)
        assert math.isfinite(got[i]["score"]) and got[i]["score"] < 0


def test_language_model_beats_single_words_on_held_out_texts(spark, mid_dir):
    scores = jobs.ngram_scores(spark, mid_dir).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > 0.95 * scores[1]


def test_mixture_weight_finds_the_maximum():
    ratios, counts = np.array([0.0, 0.5, 8.0]), np.array([30.0, 50.0, 20.0])
    gain = lambda w: (counts * np.log(w * ratios + 1 - w)).sum()
    best = ngram_lm.mixture_weight(ratios, counts)
    assert gain(best) >= max(gain(w) for w in np.linspace(0.001, 0.999, 500)) - 1e-6


def plain_scores(texts, order=2):
    """Deleted interpolation by the definition, over ``(doc_id, words, learned)`` in plain Python."""
    tuning = {i for i, _, learned in texts if learned and xxhash.xxh32_intdigest(str(i), 1) % ngram_lm.TUNING_SHARE == 0}
    fitted, tuned = collections.Counter(), collections.Counter()
    grams = lambda words, k, n: (None,) * (n - 1 > k) + tuple(words[max(0, k - n + 1) : k + 1])
    for i, words, learned in texts:
        for k in range(len(words) * learned):
            (tuned if i in tuning else fitted).update(grams(words, k, n) for n in range(1, order + 1))
            (tuned if i in tuning else fitted).update([("contexts", grams(words, k, n)[:-1]) for n in range(1, order + 1)])
    distinct = {g for g in [*fitted, *tuned] if len(g) == 1}
    weights = []

    def steps(words, k, counts):
        """Probability after each order, with the ratio and context count that its weight mixes in."""
        p = 1 / (len(distinct) + 1)
        for n in range(1, order + 1):
            gram = grams(words, k, n)
            seen = sum(c["contexts", gram[:-1]] for c in counts)
            ratio = sum(c[gram] for c in counts) / seen if seen else 0.0
            yield p, ratio, seen
            w = weights[n - 1][seen.bit_length()] if n <= len(weights) else 0.0
            p = w * ratio + (1 - w) * p
        yield p, 0.0, 0

    for n in range(order):
        groups = collections.defaultdict(list)
        for i, words, _ in texts:
            for k in range(len(words) if i in tuning else 0):
                p, ratio, seen = list(steps(words, k, [fitted]))[n]
                groups[seen.bit_length()].append(ratio / p)
        groups.pop(0, None)
        learned = {b: ngram_lm.mixture_weight(np.array(r), np.ones(len(r))) for b, r in groups.items()}
        weights.append([0.0, *(learned[min(learned, key=lambda x: (abs(x - b), x))] if learned else 0.5 for b in range(1, 64))])
    return {i: sum(math.log10(list(steps(words, k, [fitted, tuned]))[-1][0]) for k in range(len(words))) for i, words, _ in texts}


@pytest.mark.parametrize("size", [90, 110, 128, 150])
def test_language_model_scores_equal_a_plain_computation(spark, size):
    """Sizes on both sides of a power of two: counts for scoring exceed those that weights were learned on."""
    texts = [(i, f"w{i % 7} the w{i % 5} the") for i in range(size)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in ngram_lm.score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    want = plain_scores([(i, [*t.split(), "\n"], i % 4 != 1) for i, t in texts])
    # learned ratios are rounded to an eighth of an octave
    assert all(got[i] == pytest.approx(want[i], rel=0.02) for i in want)


def test_rows_without_an_id_are_scored(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (3, "a b"), (3, "a")], "doc_id long, text string")
    rows = ngram_lm.score_texts(docs, F.lit(True)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 1), (0, 3), (3, 2), (3, 3)]


def test_language_learns_from_repeated_ids(spark):
    docs = spark.createDataFrame([(1, None, "en"), (1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    assert language.fit(docs).languages == ["de", "en"]


def test_language_model_on_empty_table(spark, odd):
    assert ngram_lm.score_texts(odd.limit(0), F.lit(True)).count() == 0


def test_pieces_equal_the_library(spark, odd):
    import sentencepiece

    path = jobs.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_bpe.encode_and_decode(odd, path).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids)


def test_token_records_round_trip(spark, odd, scratch_dir):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    token_records.write_records(odd, os.path.join(scratch_dir, "records"), path, end_id=2)
    token_records.write_index(spark, os.path.join(scratch_dir, "records"), os.path.join(scratch_dir, "index"))
    rows = token_records.indexed_documents(spark, os.path.join(scratch_dir, "index")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    assert [r["doc_id"] for r in rows] == list(range(len(ODD_TEXTS)))
    for row, text in zip(rows, ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        with open(row["file"].removeprefix("file:"), "rb") as f:  # a shuffled read of one record
            f.seek(row["offset"])
            assert next(token_records.parse(f.read(row["length"])))[3].tolist() == ids
        start += len(ids)


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(5, np.array([1, 2, 3], "<u2")) + b"\n")
    assert next(token_records.parse(bytes(record)))[2] == 5
    record[20] ^= 1
    with pytest.raises(ValueError):
        next(token_records.parse(bytes(record)))


def test_language_held_out_accuracy(spark, mid_dir, odd):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = jobs.language_predictions(spark, mid_dir).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.fit(docs)
    got = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert [got[i]["lang_pred"] for i in range(4)] == ["und"] * 4 and all(0 <= r["score"] <= 1 for r in got.values())
    assert language.identify(odd, language.fit(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_toxicity_held_out_quality(spark, mid_dir, odd):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = jobs.toxicity_scores(spark, mid_dir).join(labels, "doc_id").where("held_out").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows)
    assert right / len(rows) > 0.95
    none = toxicity.fit(odd, labels.limit(0))
    assert {r["score"] for r in toxicity.score_texts(odd, none).collect()} < {0.0, *np.linspace(0, 0.01, 2), 1 / (1 + math.exp(50))}


def test_quality_measures_equal_a_plain_count(spark, odd):
    for row in quality.judge(odd).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert row["kept"] == (row["rejected_by"] is None) and not (row["base_failed"] and row["kept"])


def test_verdict_does_not_depend_on_the_order_of_rules(spark, mid_dir):
    docs, rules = spark.read.parquet(f"{mid_dir}/documents.parquet"), quality.default_rules()
    orders = [list(rules), list(rules)[::-1]]
    kept = [docs.where(quality.cascade(rules, order).isNull()).count() for order in orders]
    assert kept[0] == kept[1] < docs.count()
