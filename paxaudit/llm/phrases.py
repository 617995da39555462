"""Phrases whose words occur together more often than apart, mined shard by shard.

A phrase that is frequent in the whole corpus is frequent in at least one shard, at a support
lowered to the shard's share of the words. So each shard is mined completely on its own, the
shards' frequent phrases are united, and every shard then counts all candidates exactly.

Shards hold a bounded number of words of one language. Candidates travel as short keys in ranges
of bounded size; final counts are taken on the words themselves, so keys that collide do no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import numbered, record_batches, saved
from .ngram_lm import pack, unpack

#: Words in one shard; keys of one range that the shards send, about.
SHARD_WORDS, RANGE_KEYS = 1 << 21, 1 << 20
#: Bits of a phrase's key. Shorter keys travel cheaper but let more rare phrases pass as candidates.
KEY_BITS = 48
#: ASCII marks and line ends that no phrase crosses.
BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]")

_SHARD_SCHEMA = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.binary()), ("ids", pa.binary())])


def text_shards(docs: DataFrame, shard_words: int) -> DataFrame:
    """Pack whole texts ``(lang, text)`` into shards: a word list and word numbers, 0 for a break."""

    def run(batches):
        held: dict[str, tuple[dict, list]] = {}

        def shards():
            for lang, (known, parts) in held.items():
                ids = np.concatenate(parts)
                yield uuid.uuid4().int >> 65, lang, int((ids > 0).sum()), b"\n".join(list(known)[1:]), pack(ids)
            held.clear()

        def rows():
            size = 0
            for batch in batches:
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    known, parts = held.setdefault(lang, ({b".": 0}, []))
                    words = BREAKS.sub(b" . ", (text.as_py() or "").encode().lower()).split()
                    parts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words)))
                    parts.append(np.zeros(1, np.uint32))
                    size += len(words) + 1
                    if size >= shard_words:
                        yield from shards()
                        size = 0
            yield from shards()

        yield from record_batches(rows(), _SHARD_SCHEMA)

    return saved(docs.mapInArrow(run, "shard long, lang string, n_words long, words binary, ids binary"), "phrase-shards")


class Shard:
    """Words and word numbers of one shard."""

    def __init__(self, words: bytes, ids: bytes):
        self.words = words.split(b"\n")
        self.ids = unpack(ids, np.uint32).astype(np.int64) - 1

    def mine(self, max_words: int, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple]:
        """Distinct phrases of 1 to ``max_words`` words: ``n, keys, counts, starts`` for each length n.

        ``keep`` says by keys and counts which phrases count as frequent; longer phrases are built
        from frequent ones only. ``starts`` are positions where each phrase occurs.
        """
        word_keys = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        places = np.flatnonzero(self.ids >= 0)
        pairs, keys = self.ids[places], word_keys
        for n in range(1, max_words + 1):
            found, first, at, counts = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
            left, word = np.divmod(found, len(self.words))
            keys = word_keys[found] if n == 1 else _joined(keys[left], word_keys[word])
            short = keys >> np.uint64(64 - KEY_BITS)
            good = keep(short, counts)
            yield n, short[good], counts[good], places[first[good]]
            # a longer phrase starts where this one is frequent, here and one word further on
            number = np.full(len(self.ids) + 1, -1)
            number[places] = np.where(good[at], at, -1)
            places = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
            pairs = number[places] * len(self.words) + self.ids[np.minimum(places + n, len(self.ids) - 1)]

    def phrase(self, start: int, n: int) -> bytes:
        return b" ".join(self.words[i] for i in self.ids[start : start + n])


def _joined(left: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases from the keys of their first part and last word."""
    x = (left ^ (left >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + word
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sent(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _received(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _ranges(total: int, max_words: int) -> int:
    """Key ranges of a language with ``total`` words."""
    return max(1, -(-total * max_words // RANGE_KEYS))


def candidates(shards: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``(shard, keys)``: the keys each shard has to count, in ranges.

    ``shards`` has the language's word total as ``total``. A shard with the share t of its
    language's words sends phrases that it holds at least ``min_count * t`` times. One that it
    keeps back occurs there once less at most, which bounds every phrase's count from above.
    """
    asked = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("shard", pa.int64()), ("unseen", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    answered = pa.schema([("shard", pa.int64()), ("keys", pa.binary())])

    def mine(batches):
        def rows():
            for batch in batches:
                for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                    support = max(1, -(-min_count * row["n_words"] // max(row["total"], 1)))
                    found = [(keys, counts) for _, keys, counts, _ in Shard(row["words"], row["ids"]).mine(max_words, lambda _, n: n >= support)]
                    keys, counts = (np.concatenate(x) for x in zip(*found))
                    order = np.argsort(keys)
                    keys, counts = keys[order], counts[order].astype(np.uint32)
                    parts = _ranges(row["total"], max_words)
                    edges = np.searchsorted(keys, (np.arange(1, parts) * ((1 << KEY_BITS) / parts)).astype(np.uint64))
                    for part, (k, n) in enumerate(zip(np.split(keys, edges), np.split(counts, edges))):
                        if len(k) or support > 1:
                            yield row["lang"], part, row["shard"], support - 1, _sent(k), pack(n)

        yield from record_batches(rows(), asked)

    def unite(table: pa.Table) -> pa.Table:
        keys = [_received(k.as_py()) for k in table["keys"]]
        counts = np.concatenate([unpack(n.as_py(), np.uint32) for n in table["counts"]]).astype(np.int64)
        unseen = table["unseen"].to_numpy()
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        most = np.bincount(at, counts - np.repeat(unseen, [len(k) for k in keys]), len(distinct)) + unseen.sum()
        frequent = distinct[most >= min_count]
        # a shard that kept phrases back has to look for all candidates
        told = [frequent if kept_back else np.intersect1d(own, frequent, True) for own, kept_back in zip(keys, unseen)]
        return pa.Table.from_arrays([table["shard"].combine_chunks(), pa.array([_sent(k) for k in told], pa.binary())], schema=answered)

    sent = shards.mapInArrow(mine, "lang string, part long, shard long, unseen long, keys binary, counts binary")
    return sent.groupBy("lang", "part").applyInArrow(unite, "shard long, keys binary")


def frequent_phrases(shards: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Exact counts ``(lang, phrase, a)`` of phrases of up to ``max_words`` words, single words included.

    Each shard sends its phrases sorted and compressed, one message for every range of keys.
    """
    counted = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("phrases", pa.binary()), ("counts", pa.binary())])
    summed = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64())])

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *(_received(k.as_py()) for k in right["keys"])]))
        known, rows = lambda keys, _: np.isin(keys, wanted), []
        for row in left.to_pylist():
            shard, parts = Shard(row["words"], row["ids"]), _ranges(row["total"], max_words)
            found = [(int(key) * parts >> KEY_BITS, shard.phrase(start, n), int(times))
                     for n, keys, counts, starts in shard.mine(max_words, known) for key, times, start in zip(keys, counts, starts)]
            for part, same in groupby(sorted(found), itemgetter(0)):
                _, texts, counts = zip(*same)
                rows.append((row["lang"], part, zstandard.compress(b"\n".join(texts)), pack(np.array(counts, np.uint32))))
        return pa.Table.from_batches(record_batches(rows, counted, 1 << 30), schema=counted)

    def add(table: pa.Table) -> pa.Table:
        texts = [pa.array(zstandard.decompress(t.as_py()).split(b"\n")) for t in table["phrases"]]
        counts = [pa.array(unpack(n.as_py(), np.uint32).astype(np.int64)) for n in table["counts"]]
        sums = pa.table([pa.chunked_array(texts), pa.chunked_array(counts)], ["phrase", "a"]).group_by("phrase").aggregate([("a", "sum")])
        sums = sums.filter(pc.greater_equal(sums["a_sum"], min_count))
        lang = pa.array([table["lang"][0].as_py()] * sums.num_rows, pa.string())
        return pa.Table.from_arrays([lang, sums["phrase"].cast(pa.string()), sums["a_sum"]], schema=summed)

    told = candidates(shards, max_words, min_count)
    sent = shards.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(count, "lang string, part long, phrases binary, counts binary")
    return sent.groupBy("lang", "part").applyInArrow(add, "lang string, phrase string, a long")


def _from_word(phrase: Column, k: Column) -> tuple[Column, Column]:
    """A phrase's first ``k`` words and the rest."""
    first = F.call_function("substring_index", phrase, F.lit(" "), k)
    return first, F.substr(phrase, F.length(first) + 2)


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole^2 / (left * right)) in exact arithmetic, for counts below 10^16."""
    a, b, c = (n.cast("decimal(16,0)") for n in (whole, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), b * c)


def collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, contained_percent: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The best-scored phrases of 2 to ``max_words`` words in each language.

    Texts ``docs(lang, text)`` are lower-cased (A-Z) and cut at punctuation and line ends; words
    are what spaces and tabs part. A phrase that occurs ``a`` times is cut in two parts that occur
    ``l`` and ``r`` times; its ``score`` is floor(1000000 * a * a / (l * r)) at the cut where that
    is lowest. Phrases below ``min_count`` don't count, nor do those that a longer phrase contains
    ``contained_percent`` of the time or more. Returns ``lang, rank, phrase, a, l, r, n, score``
    with up to ``top`` rows a language, ``n`` being all its words.

    A NULL text counts as empty and a NULL language as ``und``. Repeated rows count each time.
    Equal scores are ordered by count, then by the phrase's bytes. Other columns are ignored, and
    an empty table gives an empty result.
    """
    shards = text_shards(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), shard_words)
    totals = saved(shards.groupBy("lang").agg(F.sum("n_words").alias("total")), "language-sizes")
    found = saved(frequent_phrases(shards.join(totals, "lang"), max_words, min_count), "frequent-phrases")
    found = found.withColumn("n_words", F.regexp_count("phrase", F.lit(" ")) + 1)
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))

    cuts = found.where("n_words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    first, rest = _from_word(F.col("phrase"), F.col("k"))
    cuts = cuts.withColumns({"first": first, "rest": rest}).join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = cut_score(F.col("a"), F.col("l"), F.col("r"))
    scored = cuts.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # a phrase inside a much longer one is inside one that is longer by a single word and no rarer
    longer = found.where("n_words > 2")
    inner = F.array(_from_word(F.col("phrase"), F.col("n_words") - 1)[0], _from_word(F.col("phrase"), F.lit(1))[1])
    inside = longer.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer")).groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("outer") < contained_percent * F.col("a"), F.lit(True)))

    ranked = numbered(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], "rank")
    best = ranked.where(F.col("rank") < top).join(totals.withColumnRenamed("total", "n"), "lang")
    return best.select("lang", (F.col("rank") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")
