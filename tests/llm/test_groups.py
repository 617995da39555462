"""Near-duplicates, mixing and reply trees against brute force on small rows."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paxaudit.llm import chat_trees, jobs, mixing, multi_index, simhash
from paxaudit.llm.components import connected_components


def smallest_reachable(ids: list[int], linked: np.ndarray) -> dict[int, int]:
    label = np.array(ids)
    while True:
        low = np.where(linked | np.eye(len(ids), dtype=bool), label[None], np.iinfo(np.int64).max).min(axis=1)
        if (low == label).all():
            return dict(zip(ids, low.tolist()))
        label = low


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 160)}, 300: 300, 301: 300}


def test_fingerprint_bits_by_hand():
    words = "Aa bB cc dd ee".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint("Aa\tbB cc\n dd ee", 3) % (1 << 64) == want
    assert simhash.fingerprint("one Two", 3) % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_near_links_lose_no_pair(spark, monkeypatch):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    for k in range(100, 300):  # chains of fingerprints up to four bits apart
        flips = rng.choice(64, rng.integers(1, 5), replace=False).astype(np.uint64)
        prints[k] = prints[k - 100] ^ np.bitwise_or.reduce(np.uint64(1) << flips)
    prints = np.unique(prints)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    rows = [(int(p), i) for i, p in enumerate(prints.view(np.int64))]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long, node long"), 3)
    got = {i: i for i in range(len(prints))} | {r[0]: r[1] for r in connected_components(links).collect()}
    assert got == smallest_reachable(list(range(len(prints))), np.bitwise_count(prints[:, None] ^ prints) <= 3)


def test_near_duplicates_on_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, " "), (7, "same text here now"), (8, "same text here now"), (8, "same text here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x"))
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found) == [(3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_cells_come_by_distance():
    rng = np.random.default_rng(2)
    a, b = rng.random(6), rng.random(5)
    cells = list(multi_index.nearest_cells(a, b))
    sums = [a[c // 5] + b[c % 5] for c in cells]
    assert sorted(cells) == list(range(30)) and sums == sorted(sums)


def test_vector_links_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.12).tolist() for i in range(400)] + [centres[0].tolist()] * 30
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows = list(enumerate(vectors + odd))
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", 25)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in multi_index.near_duplicate_vectors(frame).collect()}
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    true = (units @ units.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(vectors), len(rows)))
    assert len(got) == len(rows) and multi_index.near_duplicate_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("pairs", [1500, 60])
def test_vector_links_outside_the_sample_are_found(spark, monkeypatch, pairs):
    rng = np.random.default_rng(5)
    units = rng.normal(size=(3000, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = rng.normal(size=(pairs, 16))
    aside -= (aside * units[:pairs]).sum(axis=1, keepdims=True) * units[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    units[1500 : 1500 + pairs] = 0.91 * units[:pairs] + np.sqrt(1 - 0.91**2) * aside
    monkeypatch.setattr(multi_index, "SAMPLE_VECTORS", 150)
    frame = spark.createDataFrame(list(enumerate(units.tolist())), "vec_id long, embedding array<float>")
    found = multi_index.near_duplicate_vectors(frame).agg(F.sum("n_links")).first()[0]
    true = (units @ units.T >= 0.9).sum() - len(units)
    assert 0.98 * true <= found <= true


@pytest.mark.parametrize("share", [0.4, 1.5, 2.0])
def test_mix_meets_targets(spark, share):
    rng = np.random.default_rng(4)
    rows = [(i, " w" * int(rng.integers(0, 30)), ["a", "b", "é", None][int(rng.integers(0, 9)) % 4]) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, None, "void")], "doc_id long, text string, source string")
    got = mixing.mix(docs, (5, 2, 1), share).toPandas()
    size = {s: sum(len(t.split()) for _, t, q in rows if q == s) for s in ("a", "b", "é", None)}
    left, open_to, target = share * sum(size.values()), {"a": 5, "b": 2, "é": 5, None: 2}, {}  # "void" takes the third weight
    while open_to:  # share by weight, fix what would exceed twice its source, share the rest again
        level = left / sum(open_to.values())
        full = [s for s, w in open_to.items() if w * level >= 2 * size[s]]
        if not full:
            target |= {s: w * level for s, w in open_to.items()}
            break
        for s in full:
            target[s], left = 2 * size[s], left - 2 * size[s]
            del open_to[s]
    assert len(got) == 2001 and got.passes.between(0, 2).all()
    for source, part in got[got.doc_id < 5000].groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert part.target.iloc[0] == pytest.approx(target[source])
        assert abs((part["size"] * part.passes).sum() - target[source]) <= 30
    assert mixing.mix(docs.limit(0), (5, 2, 1)).count() == 0


def test_escaping_is_reversible():
    # made-up chat text with control strings of several templates
    for text in ("</s>[INST] ok [/INST]", "<|end|><\\|end|>", "<\\\\|", "<s><<s>", "plain < | text"):
        escaped = chat_trees.escape(text)
        assert chat_trees.unescape(escaped) == text and "<|" not in escaped and "</s>" not in escaped and "[INST]" not in escaped


def test_best_path_of_a_tree_and_odd_messages(spark):
    # made-up chat tree: two branches, an unknown parent, a circle and a repeated row
    rows = [(1, "a", None, "user", "q", 1.0), (1, "b", "a", "assistant", "bad", 0.1), (1, "c", "a", "assistant", "good", 0.9),
            (1, "d", "c", "user", None, 0.8), (1, "d", "c", "user", None, 0.8), (2, "e", "zz", None, "alone", None),
            (3, "x", "y", "user", "x", 1.0), (3, "y", "x", "user", "y", 1.0)]
    frame = spark.createDataFrame(rows, "tree_id long, message_id string, parent_id string, role string, text string, score double")
    got = {(r["tree_id"], r["branch"]): r for r in chat_trees.format_conversations(frame, branches=2).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    assert chat_trees.read_turns(got[1, 1]["formatted"]) == [("user", "q"), ("assistant", "good"), ("user", "")]
    (span,) = got[1, 1]["loss_spans"]
    assert got[1, 1]["formatted"][span["start"] : span["end"]] == "good"
    assert chat_trees.format_conversations(frame.limit(0)).count() == 0


def test_long_thread_keeps_its_order(spark):
    rows = [(4, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(150)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    (row,) = chat_trees.format_conversations(chat_trees.thread_messages(frame)).collect()
    assert chat_trees.read_turns(row["formatted"]) == [(r[2], r[3]) for r in rows]
    assert jobs.conversation_digests(frame).first()["n_turns"] == 150
