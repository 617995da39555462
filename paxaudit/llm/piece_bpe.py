"""Exact encoding and decoding with a SentencePiece model of merge type (BPE with byte fallback).

A merge-type encoding is the only sequence of pieces in which every two neighbours stay apart
when their joined text is merged anew. So the encoder walks a text with the longest matching
pieces, checks each new piece against the one before it, and steps back where no piece fits. A
position that failed once can't belong to the result and is never tried again.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from .common import record_batches

SPACE = "▁"
NORMAL, CONTROL, BYTE = 1, 3, 6
#: Distinct text chunks whose ids a worker remembers.
CACHE_CHUNKS = 500_000


class PieceModel:
    """Encoder and decoder for the model file at ``path``."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not proto.trainer_spec.byte_fallback):
            raise ValueError("only merge-type models with byte fallback and unchanged text are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = [p.score for p in proto.pieces]
        self.bytes_from = next(i for i, p in enumerate(proto.pieces) if p.type == BYTE)
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        spelled = [b"" if p.type == CONTROL else bytes([i - self.bytes_from]) if p.type == BYTE
                   else p.piece.replace(SPACE, " ").encode() for i, p in enumerate(proto.pieces)]
        self.lengths = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.chunks = re.compile(self._chunk_pattern())
        self.known: dict[str, bytes] = {}
        self.apart = lru_cache(1 << 18)(self._apart)

    def _chunk_pattern(self) -> str:
        """Chunks that no piece crosses: cut before a space or a mark unless a piece holds that border."""
        joined = {(a, b) for piece in self.ids for a, b in zip(piece, piece[1:])}
        if any(b == SPACE and a != SPACE for a, b in joined):
            return r"(?s).+"
        letters = {a for a in map(chr, range(0x250)) if a.isalpha()}
        marks = "".join(m for m in ".,!" if not any((a, m) in joined for a in letters))
        if not marks:
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        latin = "".join(sorted(letters))
        return f"{SPACE}*[{latin}]+(?=[{marks}])|{SPACE}*[^{SPACE}]+|{SPACE}+"

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text: best-scored neighbours first, leftmost on ties."""
        parts = list(text)
        while True:
            best = max(((self.scores[i], -k) for k in range(len(parts) - 1)
                        if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _apart(self, left: int, right: int) -> bool:
        a, b = self.pieces[left], self.pieces[right]
        return self.merged(a + b) == [a, b]

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of one chunk, where ``text`` has its spaces already replaced."""
        size = len(text)
        found: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, match in self.automaton.iter(text):
            found[end + 1 - match[0]].append(match)
        open_at = bytearray(b"\1") * (size + 1)
        ids: list[int] = []
        path: list[tuple[int, int]] = []
        at, left = 0, None
        while at < size:
            # where no piece starts, the character is spelled in bytes and merges with nothing
            matches = found[at] or [(1, -1 - at)]
            left = len(matches) if left is None else left
            while left:
                left -= 1
                length, i = matches[left]
                if open_at[at + length] and (i < 0 or not ids or ids[-1] < 0 or self.apart(ids[-1], i)):
                    path.append((at, left))
                    ids.append(i)
                    at, left = at + length, None
                    break
            else:
                open_at[at] = 0
                ids.pop()
                at, left = path.pop()
        out: list[int] = []
        for i in ids:
            out += [i] if i >= 0 else [self.bytes_from + b for b in text[-1 - i].encode()]
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end ids, as little-endian unsigned 32-bit integers."""
        edge = [np.uint32(i).tobytes() for i in (self.begin, self.end)]
        if not text:
            return b"".join(edge)
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE))
        if len(self.known) > CACHE_CHUNKS:
            self.known.clear()
        for chunk in set(chunks).difference(self.known):
            self.known[chunk] = np.array(self.encode_chunk(chunk), "<u4").tobytes()
        return edge[0] + b"".join(map(self.known.__getitem__, chunks)) + edge[1]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; control ids are silent and the leading space of the first piece goes."""
        ids = np.frombuffer(ids, "<u4")
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        at = np.repeat(shift, lengths)
        at += np.arange(len(at))
        text = self.spelling[at].tobytes().decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(2)
def load_model(path: str) -> PieceModel:
    """The model, read once per Python worker."""
    return PieceModel(path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text and decode the ids again: ``doc_id, ids binary, decoded string, restored boolean``.

    ``ids`` holds little-endian unsigned 32-bit integers with the begin and end ids. A NULL text
    counts as empty. ``restored`` says whether the decoded text equals the input. One row per
    input row, in any order; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string()), ("restored", pa.bool_())])

    def run(batches):
        model = load_model(model_path)

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    text = text.as_py() or ""
                    ids = model.encode(text)
                    decoded = model.decode(ids)
                    yield doc_id, ids, decoded, decoded == text

        yield from record_batches(rows(), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string, restored boolean")
