"""N-gram language model by deleted interpolation, learned from and applied to a whole corpus.

Each order's maximum-likelihood estimate is mixed with the next lower order's probability. The
mixture weight depends on how often the context was seen (buckets of doubling frequency) and is
learned by expectation-maximisation on tuning texts whose own counts are left out.

Texts are packed into blocks of token arrays. To count, every block sends each distinct n-gram
once to the bucket of its key; the bucket adds up all blocks' counts and answers each block in
the same order. So a frequent n-gram weighs no more than a rare one, no table of n-grams is ever
broadcast, and each task's memory is bounded by the block and bucket sizes.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import record_batches, saved

#: Tokens in one block; n-gram keys sent to one bucket, about.
BLOCK_TOKENS, BUCKET_KEYS = 1 << 21, 1 << 20
#: One in this many training texts tunes the mixture weights.
TUNING_SHARE = 10
#: Width of a ratio bin, in parts of an octave, and the bin of estimates that are zero.
RATIO_STEPS, ZERO_RATIO = 8, -(1 << 20)
_BEGIN, _END = np.uint64(0x9E3779B97F4A7C15), b"\n"


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array by byte planes."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _mixed(a: np.ndarray, b: np.ndarray, order: int) -> np.ndarray:
    """Keys of n-grams from the keys of their first part and last word; the low bits hold the order."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b * np.uint64(0x94D049BB133111EB)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x & ~np.uint64(7) | np.uint64(order)


def grams(words: np.ndarray, tokens: np.ndarray, first: np.ndarray, order: int):
    """Distinct n-grams of a block for n = 1 to ``order``.

    Returns for each n the keys, the index of every token's n-gram, and the index of its context
    in the keys of n - 1; the context of a text's first token has the index after the last key.
    """
    out = [(_mixed(words, words, 1), tokens.astype(np.int64), None)]
    for n in range(2, order + 1):
        keys, ids, _ = out[-1]
        context = np.empty_like(ids)
        context[1:] = ids[:-1]
        context[first] = len(keys)
        pairs, own = np.unique(context * len(words) + tokens, return_inverse=True)
        left, word = np.divmod(pairs, len(words))
        out.append((_mixed(np.append(keys, _BEGIN)[left], words[word], n), own, context))
    return out


_BLOCK_KINDS = ("block long, tuning boolean, texts long, tokens long, learned_texts long, learned_tokens long, "
                "doc_ids binary, named binary, lengths binary, learned binary, words binary, ids binary")
_BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("tuning", pa.bool_()),
                           *((n, pa.int64()) for n in ("texts", "tokens", "learned_texts", "learned_tokens")),
                           *((n, pa.binary()) for n in ("doc_ids", "named", "lengths", "learned", "words", "ids"))])


def text_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Tokenize whole texts and pack them into blocks; tuning texts get blocks of their own."""

    def packed(tuning: bool, held: list) -> tuple:
        ids, learned, tokens = zip(*held)
        lengths, learned = np.array([len(t) for t in tokens], np.int64), np.array(learned, np.uint8)
        named = np.array([i is not None for i in ids], np.uint8)
        words, tokens, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        frequent = np.argsort(-counts, kind="stable")
        rank = np.empty_like(frequent)
        rank[frequent] = np.arange(len(words))
        return (uuid.uuid4().int >> 65, tuning, len(ids), len(tokens), int(learned.sum()), int(lengths[learned > 0].sum()),
                pack(np.array([i or 0 for i in ids], np.int64)), pack(named), pack(lengths), pack(learned), pack(words[frequent]),
                pack(rank[tokens].astype(np.uint32)))

    def run(batches):
        held, size = {False: [], True: []}, {False: 0, True: 0}

        def rows():
            for batch in batches:
                for doc_id, text, learned in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                    words = (text.as_py() or "").encode().lower().split()
                    words.append(_END)
                    tokens = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                    tuning = learned and xxhash.xxh32_intdigest(str(doc_id), 1) % TUNING_SHARE == 0
                    held[tuning].append((doc_id, learned, tokens))
                    size[tuning] += len(tokens)
                    if size[tuning] >= BLOCK_TOKENS:
                        yield packed(tuning, held[tuning])
                        held[tuning], size[tuning] = [], 0
            for tuning in (False, True):
                if held[tuning]:
                    yield packed(tuning, held[tuning])

        yield from record_batches(rows(), _BLOCK_SCHEMA)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)))
    return saved(rows.mapInArrow(run, _BLOCK_KINDS), "text-blocks")


class Block:
    """Token arrays of one packed block and its n-grams in key order."""

    def __init__(self, row: dict, order: int):
        self.lengths = unpack(row["lengths"], np.int64)
        self.learned = unpack(row["learned"], np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        words, tokens = unpack(row["words"], np.uint64), unpack(row["ids"], np.uint32)
        self.grams = grams(words, tokens, self.starts, order)
        self.keys = np.concatenate([keys for keys, _, _ in self.grams])
        self.by_key = np.argsort(self.keys)

    def counts(self) -> np.ndarray:
        """Occurrences of each n-gram in the block's training texts, in key order."""
        weights = np.repeat(self.learned, self.lengths)
        found = [np.bincount(ids, weights, len(keys)) for keys, ids, _ in self.grams]
        return np.concatenate(found).astype(np.uint32)[self.by_key]


def _corpus_counts(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """Answer every block with the corpus counts of its n-grams, one row per block and bucket.

    ``fitted`` and ``tuned`` are counts from the fitting and the tuning texts. One row per bucket
    without a block holds the number of distinct training words among its keys.
    """
    asked = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("tuning", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())])
    answered = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("tuning", pa.bool_()), ("words", pa.int64()), ("fitted", pa.binary()), ("tuned", pa.binary())])

    def ask(batches):
        def rows():
            for batch in batches:
                for row in range(batch.num_rows):
                    row = batch.slice(row, 1).to_pylist()[0]
                    block = Block(row, order)
                    keys, counts = block.keys[block.by_key], block.counts()
                    edges = np.searchsorted(keys, (np.arange(1, buckets) * ((1 << 64) / buckets)).astype(np.uint64))
                    for k, (part, n) in enumerate(zip(np.split(keys, edges), np.split(counts, edges))):
                        if len(part):
                            yield k, row["block"], row["tuning"], pack(np.diff(part, prepend=np.uint64(0))), pack(n)

        yield from record_batches(rows(), asked)

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
        edges = np.cumsum([len(k) for k in keys])[:-1]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = [unpack(c.as_py(), np.uint32) for c in table["counts"]]
        tuning = np.repeat(table["tuning"].to_numpy(), [len(k) for k in keys])
        counts = np.concatenate(counts)
        fitted, tuned = (np.bincount(at, counts * on, len(distinct)).astype(np.uint64) for on in (~tuning, tuning))
        words = int(((fitted + tuned > 0) & (distinct & np.uint64(7) == 1)).sum())
        bucket = table["bucket"][0].as_py()
        rows = [(bucket, block, own, None, pack(f), pack(t)) for block, own, f, t in zip(
            table["block"].to_pylist(), table["tuning"].to_pylist(), np.split(fitted[at], edges), np.split(tuned[at], edges))]
        columns = zip(*rows, (bucket, None, None, words, None, None))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, answered)], schema=answered)

    sent = blocks.mapInArrow(ask, "bucket int, block long, tuning boolean, keys binary, counts binary")
    kinds = "bucket int, block long, tuning boolean, words long, fitted binary, tuned binary"
    return saved(sent.groupBy("bucket").applyInArrow(answer, kinds), "ngram-counts")


class Model:
    """Corpus totals and the mixture weights learned so far, one table per order."""

    def __init__(self, totals: dict, words: int):
        self.totals, self.words = totals, words
        self.weights: list[np.ndarray] = []

    def estimates(self, block: Block, fitted: np.ndarray, tuned: np.ndarray, all_counts: bool):
        """For each order: every token's relative frequency after its context, and the context's count."""
        counts = np.empty(len(block.keys))
        counts[block.by_key] = fitted + tuned if all_counts else fitted
        texts, tokens = (self.totals[n][0] + (self.totals[n][1] if all_counts else 0) for n in ("texts", "tokens"))
        at, before = 0, None
        for keys, ids, context in block.grams:
            own = counts[at : at + len(keys)]
            seen = np.full(len(ids), float(tokens)) if context is None else np.append(before, texts)[context]
            yield np.divide(own[ids], seen, out=np.zeros(len(ids)), where=seen > 0), seen
            at, before = at + len(keys), own

    def probabilities(self, block: Block, fitted: np.ndarray, tuned: np.ndarray, all_counts: bool) -> np.ndarray:
        """Mixed probability of every token by the orders whose weights are learned."""
        p = np.full(int(block.lengths.sum()), 1 / (self.words + 1))
        for weights, (ratio, seen) in zip(self.weights, self.estimates(block, fitted, tuned, all_counts)):
            w = weights[frequency_bucket(seen)]
            p = w * ratio + (1 - w) * p
        return p


def frequency_bucket(seen: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, else 1 + floor(log2(count))."""
    return np.frexp(seen)[1]


def mixture_weight(ratios: np.ndarray, counts: np.ndarray, rounds: int = 200) -> float:
    """EM for one weight w that maximises the sum of counts * log(w * ratio + 1 - w)."""
    w = 0.5
    for _ in range(rounds):
        w = float((counts * w * ratios / (w * ratios + 1 - w)).sum() / counts.sum())
        w = min(max(w, 1e-6), 1 - 1e-6)
    return w


def _answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("bucket")
    return tuple(np.concatenate([unpack(v.as_py(), np.uint64) for v in table[n]]).astype(float) for n in ("fitted", "tuned"))


def _learn_order(model: Model, blocks: DataFrame, counts: DataFrame) -> None:
    """Learn the next order's weights from the tuning texts' ratios of estimate to lower order."""
    order = len(model.weights) + 1
    schema = pa.schema([("seen", pa.int32()), ("ratio", pa.int32()), ("n", pa.int64())])

    def ratios(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            block, answers = Block(row, order_all), _answers(right)
            p = model.probabilities(block, *answers, all_counts=False)
            estimate, seen = list(model.estimates(block, *answers, all_counts=False))[order - 1]
            some = (estimate > 0) & (seen > 0)
            ratio = np.full(len(p), ZERO_RATIO)
            ratio[some] = np.round(np.log2(estimate[some] / p[some]) * RATIO_STEPS)
            pairs, n = np.unique(np.stack([frequency_bucket(seen), ratio]), axis=1, return_counts=True)
            rows += zip(*pairs.tolist(), n.tolist())
        columns = zip(*rows) if rows else ([], [], [])
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    order_all = model.order
    found = blocks.where("tuning").groupBy("block").cogroup(counts.where("tuning").groupBy("block"))
    table = found.applyInArrow(ratios, "seen int, ratio int, n long").groupBy("seen", "ratio").agg(F.sum("n").alias("n")).toPandas()
    learned = {}
    for seen, part in table[table.seen > 0].groupby("seen"):
        ratio = np.where(part.ratio == ZERO_RATIO, 0.0, np.exp2(part.ratio / RATIO_STEPS))
        learned[seen] = mixture_weight(ratio, part.n.to_numpy())
    model.weights.append(weight_table(learned))


def weight_table(learned: dict[int, float]) -> np.ndarray:
    """Weights of all frequency buckets; one that wasn't learned takes the nearest learned one's.

    Scoring counts the tuning texts too, so contexts may fall into a bucket above all learned ones.
    """
    weights, known = np.full(1100, 0.5), np.array(sorted(learned))
    if len(known):
        nearest = known[np.abs(np.arange(len(weights))[:, None] - known).argmin(axis=1)]
        weights = np.array([learned[k] for k in nearest.tolist()])
    weights[0] = 0.0
    return weights


def score_texts(docs: DataFrame, training: Column, order: int = 2) -> DataFrame:
    """Score every whole text with an n-gram model of the training texts.

    ``training`` marks the rows to learn from (NULL: not). Words are split at ASCII white space
    after lower-casing A-Z; each text ends with one end token, which is scored too. Returns
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per row: known tokens occur in
    training, ``score`` is the model's log10 probability of the text, ``base_score`` that of an
    add-half unigram model. NULL and empty texts hold the end token only. Without training texts
    every token gets the same probability. Rows with equal or missing ids are scored on their own,
    and an empty table gives an empty result.
    """
    blocks = text_blocks(docs, training)
    tuned = F.col("tuning").cast("int")
    sums = blocks.agg(F.sum("tokens"), *[F.coalesce(F.sum(F.col(f"learned_{n}") * on), F.lit(0)) for n in ("texts", "tokens") for on in (1 - tuned, tuned)]).first()
    buckets = max(1, -(-(sums[0] or 0) * order // BUCKET_KEYS))
    counts = _corpus_counts(blocks, order, buckets)
    model = Model({"texts": sums[1:3], "tokens": sums[3:5]}, counts.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0])
    model.order = order
    answers = counts.where("block IS NOT NULL")
    for _ in range(order):
        _learn_order(model, blocks, answers)
    total = int(sum(model.totals["tokens"]))
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_tokens", "n_known", "train_tokens")), ("base_score", pa.float64()), ("score", pa.float64())])

    def scores(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for row in left.to_pylist():
            block, (fitted, tuned) = Block(row, order), _answers(right)
            known = np.empty(len(block.keys))
            known[block.by_key] = fitted + tuned
            known = known[block.grams[0][1]]
            base = np.log10((known + 0.5) / (total + 0.5 * (model.words + 1)))
            p = np.log10(model.probabilities(block, fitted, tuned, all_counts=True))
            per_text = lambda x: np.add.reduceat(x, block.starts)
            ids = pa.array(unpack(row["doc_ids"], np.int64), mask=unpack(row["named"], np.uint8) == 0)
            parts.append(pa.Table.from_arrays([ids, *(pa.array(x) for x in (
                block.lengths, per_text((known > 0).astype(np.int64)),
                np.full(len(block.lengths), total), per_text(base), per_text(p)))], schema=schema))
        return pa.concat_tables(parts) if parts else schema.empty_table()

    kinds = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scores, kinds)
