"""Phrase mining, the Merkle manifest and address verdicts against plain readings of small rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from paxaudit.llm import jobs, merkle, phrases, url_filter

A_TO_Z = str.maketrans(url_filter.UPPER, url_filter.LOWER)


def plain_collocations(rows, min_count, top, max_words=3):
    """Count every phrase of every text at once and score it by the definition."""
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang or "und", tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    out = []
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < min_count:
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        inside = any(other[0] == lang and len(other[1]) > len(phrase) and n >= min_count and 2 * n >= a and
                     any(other[1][i : i + len(phrase)] == phrase for i in range(len(other[1]))) for other, n in counts.items())
        if not inside:
            out.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranked, seen = [], collections.Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("shard_words", [50, 700, 1 << 20])
def test_phrases_equal_a_plain_count(spark, shard_words):
    """Many small shards send every phrase; a few large ones keep rare phrases back at first."""
    draw = random.Random(4)
    words = ["New", "York", "city", "in", "the", "É", "a", "a", "x.y", "\u00a0z", "b\x1fc", "日本"]
    texts = [" ".join(draw.choices(words, range(12, 0, -1), k=draw.randint(0, 40))) + draw.choice([".", "\t\x0b", "!", " "]) for _ in range(150)]
    rows = [(draw.choice(["en", "en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), ("en", "New York " * 300), (None, texts[0]), (None, texts[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    got = phrases.collocations(docs, min_count=6, top=25, shard_words=shard_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, 6, 25))


def test_phrase_scores_do_not_overflow(spark):
    big = spark.createDataFrame([(10**12, 10**12 + 1, 10**12)], "a long, l long, r long")
    assert big.select(phrases.cut_score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10**6 * 10**24 // ((10**12 + 1) * 10**12)


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and for every leaf its runs with a gap, by the definition."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            start = k - k % 8
            paths[leaf].append("".join("*" if i == k else nodes[i] for i in range(start, min(start + 8, len(nodes)))))
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], paths


def plain_manifest(rows, value=lambda row: row):
    """Subroots, root and paths of ``(doc_id, lang, ...)`` rows."""
    leaves = collections.defaultdict(list)
    for row in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in value(row)))
        leaves[row[1]].append(((row[0] is not None, row[0] or 0), leaf))
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in sorted(leaves[lang])]) for lang in langs}
    root, tops = plain_tree([trees[lang][0] for lang in langs])
    return root, {(lang, leaf): (trees[lang][0], path + top) for lang, top in zip(langs, tops)
                  for (_, leaf), path in zip(sorted(leaves[lang]), trees[lang][1])}


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "en": 8, "de": 9}, {"en": 1300, None: 65, "": 2, "É": 1, "z": 513}])
def test_manifest_equals_a_plain_tree(spark, request, sizes):
    """Lone leaves, last runs of one node, several blocks, missing and repeated ids; many shuffle partitions."""
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None if k == 1 else k // 2 if k < 9 else k, lang, f"T{k}" if k % 5 else None) for lang, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, lang string, text string, size int").repartition(4)
    leaf = [merkle.record_digest([F.col("doc_id"), F.col("lang"), text]) for text in (F.col("text"), F.lower("text"))]
    got = merkle.prove(docs.withColumns({"leaf": leaf[0], "changed": F.when(F.col("doc_id") % 3 == 0, leaf[1])}), "lang", "doc_id").collect()
    root, want = plain_manifest(rows)
    assert len(got) == len(rows) and {r["root"] for r in got} == {root}
    for row in got:
        assert (row["subroot"], row["path"]) == want[row["lang"], row["leaf"]]
        assert (row["version"] is None) == (row["changed"] is None)
        if row["version"]:
            node = row["changed"]
            for run, copied in zip(row["path"], row["version"][1:], strict=True):
                node = sha(run.replace("*", node))
                assert node == copied
            assert (row["version"][-1] == root) == (row["changed"] == row["leaf"])


def test_manifest_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string, changed string")
    assert merkle.prove(empty, "lang", "doc_id").count() == 0


def test_tampering_is_noticed_where_a_text_changes(spark, small_dir):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = jobs.document_manifest(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        text = docs[row["doc_id"]]["text"] or ""
        changed = zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and text != text.translate(A_TO_Z)
        assert row["verified"] == (row["folded_root"] == row["root"]) == (not changed)


# made-up addresses
TAUGHT = [(f"https://{a}-{b}.example/{p}", u) for u, names, ends in ((1, ("casino", "pills", "bets"), ("win", "cheap", "free")), (0, ("garden", "museum", "news"), ("city", "old", "north")))
          for a in names for b in ends for p in ("", "en/1")]


def test_address_parts_and_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "no scheme/x": ("", "", None), "x://": ("", "", None),
        "HTTP://WWW.Example.ORG/es/A?b": ("www.example.org", "/es/A", "example.org/es/"), "http://example.org": ("example.org", "", None),
        "http://example.org/": ("example.org", "/", "org/"), "http://org/en/1": ("org", "/en/1", "org/"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/"), "http://a.example.org/en/17#x": ("a.example.org", "/en/17", "example.org/en/1"),
        "http://a.com/fr?x=/y": ("a.com", "/fr", None), "http://a.com/fr/\n/b://c": ("a.com", "/fr/\n/b://c", "com/fr/"), "a://b?c://d.com/fr/": ("b", "", None),
        "http://a.com/de/" + "x" * 50_000: ("a.com", "/de/" + "x" * 50_000, "com/de/"),
    }
    model = url_filter.fit(spark.createDataFrame(TAUGHT + [(None, None)], "url string, unwanted int"))
    pages = spark.createDataFrame([(u, "old") for u in [*cases, "http://org/en/1"]], "url string, score string")
    rows = url_filter.judge(pages, jobs.URL_RULES, model).collect()
    assert len(rows) == len(cases) + 1
    for row in rows:
        assert (row["host"], row["path"], row["rule"]) == cases[row["url"]]
        ruled = {rule: verdict for verdict, rule in jobs.URL_RULES}.get(row["rule"])
        assert row["verdict"] == (ruled or ("block" if row["score"] >= 0.5 else "allow"))
    assert url_filter.judge(pages.limit(0), [], model).count() == 0


def test_longest_rule_wins_and_ties_are_settled(spark):
    rules = [("allow", "b.a/x"), ("block", "a/xyz"), ("allow", "a/xyz"), ("block", "a/")]
    host, path = F.lit("b.a"), F.lit("/xyz")
    assert tuple(spark.range(1).select(url_filter.matching_rule(host, path, rules).alias("r")).first()["r"]) == ("a/xyz", "block")


def test_unseen_addresses_are_told_apart(spark):
    model = url_filter.fit(spark.createDataFrame(TAUGHT, "url string, unwanted int"))
    urls = ["http://bets-now.example/", "http://best-casino.example/en/4", "http://news-today.example/", "http://the-museum.example/en/4"]
    rows = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), [], model).collect()
    assert {r["url"]: r["verdict"] for r in rows} == dict(zip(urls, ["block", "block", "allow", "allow"]))
