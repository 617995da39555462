"""Named jobs ``job(spark, data_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, scratch_path
from . import (
    chat_trees,
    language,
    merkle,
    mixing,
    multi_index,
    ngram_lm,
    phrases,
    piece_bpe,
    quality,
    simhash,
    token_records,
    toxicity,
    url_filter,
)
from .common import with_text_values

TOXIC_FROM = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Rows whose CRC-32 of the doc_id's text leaves the remainder ``fold``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return ngram_lm.score_texts(docs, ~in_fold(5, 1)).withColumn("held_out", in_fold(5, 1))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 to 2 to 1, at 1.5 times all words."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprint, three bits apart at most."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    coded = piece_bpe.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.where(~in_fold(3, 1)))
    return language.identify(docs.select("doc_id", "text"), model).drop("text").withColumn("held_out", in_fold(3, 1))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.where(~in_fold(4, 2)), read_table(spark, data_dir, "labels"))
    scored = toxicity.score_texts(docs, model).drop("text")
    return scored.withColumns({"held_out": in_fold(4, 2), "predicted": (F.col("score") >= TOXIC_FROM).cast("int")})


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, cosine 0.9 or more."""
    return multi_index.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations ``(conv_id, turn, role, text)`` and digest what is read back from them."""
    formatted = chat_trees.format_conversations(chat_trees.thread_messages(rows))

    def make():
        def digests(pairs):
            for pair in pairs:
                text, spans = pair["formatted"], pair["loss_spans"]
                turns = chat_trees.read_turns(text)
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(chat_trees.unescape(text[s["start"] : s["end"]]) for s in spans)
                yield len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)

        return digests

    fields = [("n_turns", "long", pa.int64()), ("turns_sha256", "string", pa.string()), ("loss_chars", "long", pa.int64()),
              ("loss_sha256", "string", pa.string()), ("formatted_chars", "long", pa.int64())]
    read = formatted.select(F.col("tree_id").alias("conv_id"), F.struct("formatted", "loss_spans").alias("text"))
    return with_text_values(read, make, fields).drop("text")


def token_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token record files and list what the files hold."""
    path = scratch_path(spark, "token-records")
    token_records.write_records(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    token_records.write_index(spark, path, f"{path}-index")
    return token_records.indexed_documents(spark, f"{path}-index").select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def phrase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("lang", "text"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of every document, and whether the root still holds after tampering.

    A third of the documents is tampered with: the letters A-Z of their texts are lower-cased.
    """
    docs = read_table(spark, data_dir, "documents")
    values = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    tampered = values | {"text": F.translate("text", url_filter.UPPER, url_filter.LOWER)}
    changed = F.when(in_fold(3, 0), merkle.record_digest(tampered.values()))
    proved = merkle.prove(docs.select("doc_id", "lang", merkle.record_digest(values.values()).alias("leaf"), changed.alias("changed")), "lang", "doc_id")
    root = F.coalesce(F.element_at("version", -1), merkle.folded(F.col("leaf"), F.col("path")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.replace(F.array_join("path", ""), F.lit(merkle.GAP), F.lit("")), 256).alias("proof_sha256"),
        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def page_verdicts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Allow or block ``pages(page_id, url)`` by the address rules and a classifier taught by ``labelled(url, unwanted)``."""
    judged = url_filter.judge(pages.select("page_id", "url"), URL_RULES, url_filter.fit(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
