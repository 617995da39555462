"""Near-duplicate texts by SimHash, with candidate pairs from anchor points.

Anchors are the words of a fixed random code over 64 bits. A fingerprint at distance r from its
nearest anchor (its home; r is at most the code's covering radius) is sent to every anchor within
r plus the link threshold. Two fingerprints x, y within the threshold then always meet: if x is
the one nearer to its home, y is within r(x) + threshold <= r(y) + threshold of that home. So
comparing visitors with residents per anchor loses no link.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import blocks, saved
from .components import connected_components, merge_labels

#: Residents or visitors of one anchor that one task compares at once.
BLOCK_ROWS = 20_000

_LANES = np.arange(16, dtype=np.uint64)
_LANE_MASK = np.uint64(0x0001000100010001)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; 0 without words.

    Words are split at ASCII white space after lower-casing A-Z. A bit is set if it is set in
    more than half of the shingles' hashes. Shorter texts hash their whole word sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    starts = [words[k:] for k in range(min(shingle_words, len(words)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*starts)), repeat(42))
    values = np.fromiter(hashes, np.uint64, count=len(starts[-1]))
    ones = np.zeros((4, 16), np.int64)
    for k in range(0, len(values), 8192):
        lanes = ((values[k : k + 8192, None] >> _LANES) & _LANE_MASK).sum(axis=0, dtype=np.uint64)
        for lane in range(4):
            ones[lane] += (lanes >> np.uint64(16 * lane)).astype(np.int64) & 0xFFFF
    bits = (2 * ones.ravel() > len(values)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint long)`` of every whole text; a NULL text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches):
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())], schema=schema
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def anchor_code(distinct: int, seed: int = 7) -> np.ndarray:
    """The anchors for that many fingerprints: a seeded random code of about 8 sqrt(n) words."""
    size = 1 << max(4, int(np.ceil(np.log2(8 * np.sqrt(max(distinct, 1))))))
    return np.random.default_rng(seed).integers(0, 1 << 64, size, dtype=np.uint64)


def _visits(nodes: DataFrame, anchors: np.ndarray, max_bits: int) -> DataFrame:
    """One row per fingerprint and anchor in its reach; ``home`` marks the nearest anchor."""
    schema = pa.schema([("anchor", pa.int32()), ("fingerprint", pa.int64()), ("node", pa.int64()), ("home", pa.bool_())])

    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy()
            nodes = batch.column(1).to_numpy()
            step = max(1, (1 << 21) // len(anchors))
            for k in range(0, len(prints), step):
                part = prints[k : k + step]
                far = np.bitwise_count(part.view(np.uint64)[:, None] ^ anchors)
                row, anchor = np.nonzero(far <= far.min(axis=1)[:, None] + np.uint8(max_bits))
                home = far.argmin(axis=1)[row] == anchor
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int32)), pa.array(part[row]), pa.array(nodes[k : k + step][row]), pa.array(home)],
                    schema=schema,
                )

    return nodes.select("fingerprint", "node").mapInArrow(run, "anchor int, fingerprint long, node long, home boolean")


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all ``nodes(fingerprint, node)`` within ``max_bits`` bits.

    Fingerprints must be distinct. Links of one block are reduced to one per node, so their
    number is linear in the visits; their connected components are those of all pairs.
    """
    visits = saved(_visits(nodes, anchor_code(nodes.count()), max_bits), "anchor-visits")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy()
        prints, ids = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
        here, there = np.flatnonzero(home), np.flatnonzero(~home)
        label = np.arange(len(ids))
        step = max(1, (1 << 21) // max(1, len(here)))
        for k in range(0, len(there) if len(here) else 0, step):
            part = there[k : k + step]
            i, j = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[here]) <= max_bits)
            label = merge_labels(label, part[i], here[j])
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.Table.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], schema=schema)

    return blocks(visits, "anchor", BLOCK_ROWS).groupBy("anchor", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, over any chain of links.

    Returns ``doc_id, fingerprint long, component_id``, one row per input row; ``component_id`` is
    the smallest doc_id reachable. Texts without words share fingerprint 0 and link like any other.
    Equal fingerprints are compared once. An empty table gives an empty result. Rows with a NULL
    doc_id are kept; the group takes its id from the others.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "fingerprint-classes")
    groups = connected_components(near_links(nodes, max_bits))
    classes = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
