"""Token ids as length-delimited binary record files with a separate offset index.

One record holds one document::

    length   8 bytes, payload bytes
    check    4 bytes, masked CRC-32 of the length
    payload  1 byte 1 if there is a doc_id, 8 bytes doc_id, 1 byte id width (2 or 4), then the ids
    check    4 bytes, masked CRC-32 of the payload
    newline  1 byte

All integers are little-endian. A masked checksum is the CRC rotated right by 15 bits plus
0xA282EAD8, so that checksums of data that hold checksums stay useful. Spark's text writer stores
the records, so files appear only when their task is committed, on any file system Spark can
write. Readers that shuffle fetch single records by the index's file, offset and length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import record_batches

#: White space as the tokenizer's own splitting sees it.
_SPACES = " \t-\r\x85\xa0  -     　"
_LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
#: Chunks that no token crosses: before white space, and between letters and a mark.
_CHUNKS = re.compile(f"[{_SPACES}]*+(?:[{_LETTERS}]++(?=[.,!])|[^{_SPACES}]++)|[{_SPACES}]++")
#: A chunk that the tokenizer's own splitting leaves whole.
_WORD = re.compile(f" ?[{_LETTERS}]+")
#: Distinct chunks after which a worker starts a new cache; it remembers at most twice as many.
CACHE_CHUNKS = 400_000


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}
#: Records in one file at most.
FILE_RECORDS = 8192


class ChunkedTokenizer:
    """A byte-level tokenizer that encodes each distinct chunk of text once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True  # chunks hold none, so none are looked for
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.merge, self.characters = self.tokenizer.model.tokenize, _byte_characters()
        self.code = "H" if self.dtype == "<u2" else "I"
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, packed as little-endian integers of ``dtype``.

        The library reads strings such as ``<|endoftext|>`` as one token; it gets such texts whole.
        """
        if any(special in text for special in self.special):
            self.tokenizer.encode_special_tokens = False
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.encode_special_tokens = True
            return array(self.code, ids).tobytes()
        chunks = _CHUNKS.findall(text)
        if len(self.known) > CACHE_CHUNKS:
            self.older, self.known = self.known, {}  # chunks still in use move over when they are met
        new = set(chunks).difference(self.known)
        met = [chunk for chunk in new if chunk in self.older]
        self.known.update(zip(met, map(self.older.__getitem__, met)))
        new.difference_update(met)
        words = [chunk for chunk in new if _WORD.fullmatch(chunk)]
        for word in words:
            spelled = word.encode().decode("latin-1").translate(self.characters)
            self.known[word] = array(self.code, [t.id for t in self.merge(spelled)]).tobytes()
        new = list(new.difference(words))
        for chunk, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[chunk] = array(self.code, got.ids).tobytes()
        return b"".join(map(self.known.__getitem__, chunks))


@lru_cache(2)
def load_tokenizer(path: str) -> ChunkedTokenizer:
    """The tokenizer, read once per Python worker."""
    return ChunkedTokenizer(path)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record of the file format, without the newline that the text writer adds."""
    payload = struct.pack("<?qB", doc_id is not None, doc_id or 0, ids.itemsize) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))])


def parse(content: bytes):
    """Yield ``(offset, length, doc_id, ids)`` of each record; raise on any damage."""
    at = 0
    while at < len(content):
        size, check = struct.unpack_from("<QI", content, at)
        end = at + 12 + size
        if masked_crc(content[at : at + 8]) != check or end + 5 > len(content):
            raise ValueError(f"damaged record length at byte {at}")
        payload = content[at + 12 : end]
        if masked_crc(payload) != struct.unpack_from("<I", content, end)[0]:
            raise ValueError(f"damaged record at byte {at}")
        known, doc_id, width = struct.unpack_from("<?qB", payload)
        yield at, end + 5 - at, doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=10)
        at = end + 5


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the records to ``path`` by doc_id.

    Files follow each other in ascending doc_id order, and so do the records in a file; rows
    without a doc_id come first, repeated ids stay together and each row is written. A NULL text
    counts as empty, and an empty table gives no records.
    """

    schema = pa.schema([("record", pa.binary())])

    def run(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([end_id], tokenizer.dtype).tobytes()

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(tokenizer.encode(text.as_py() or "") + end, tokenizer.dtype)
                    yield (frame(doc_id, ids),)

        yield from record_batches(rows(), schema)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    records = ordered.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    records.write.option("maxRecordsPerFile", FILE_RECORDS).option("lineSep", "\n").text(path)


def write_index(spark: SparkSession, path: str, index_path: str) -> None:
    """Read all record files, verify them and write their offset index as Parquet.

    Columns: ``file, offset, length, doc_id, n_tokens, before`` (ids before it in its file) and
    ``ids_crc32`` of the ids as unsigned 32-bit integers.
    """
    schema = pa.schema([("file", pa.string()), *((n, pa.int64()) for n in ("offset", "length", "doc_id", "n_tokens", "before", "ids_crc32"))])

    def run(batches):
        def rows():
            for batch in batches:
                for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    before = 0
                    for offset, length, doc_id, ids in parse(content.as_py()):
                        yield file, offset, length, doc_id, len(ids), before, zlib.crc32(ids.astype("<u4").tobytes())
                        before += len(ids)

        yield from record_batches(rows(), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("path", "content")
    kinds = "file string, offset long, length long, doc_id long, n_tokens long, before long, ids_crc32 long"
    files.mapInArrow(run, kinds).write.parquet(index_path)


def indexed_documents(spark: SparkSession, index_path: str) -> DataFrame:
    """The index with ``start``, the number of ids of all documents before each one."""
    index = spark.read.parquet(index_path)
    order = Window.orderBy(F.col("first").asc_nulls_first(), "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(
        F.sum("n_tokens").alias("total"), F.min_by("doc_id", "offset").alias("first"), F.max("doc_id").alias("last")
    )
    starts = files.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").withColumn("start", F.col("file_start") + F.col("before")).drop("file_start")
