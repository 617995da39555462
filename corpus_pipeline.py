"""Training-corpus pipeline: from raw documents to token ids, in stages that each keep less or say more.

Every stage is written as Parquet below the session's checkpoint folder and read again by the
next, so a lost executor costs at most one stage's unfinished tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxaudit.llm import jobs, language, mixing, piece_bpe, simhash, toxicity
from paxaudit.llm.common import saved
from paxaudit.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold; the labels table trains the scores."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, model, "_toxicity").where(F.col("_toxicity") < jobs.TOXIC_FROM).drop("_toxicity")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without letters go.

    A text in a language that the labelled documents don't teach counts as the most similar taught
    one and stays. Without any labelled document, every text with a letter stays.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    read = language.identify(docs, model, ("_language", "_confidence"))
    return read.where(F.col("_language") != language.UNDETERMINED).drop("_language", "_confidence")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so different texts stay when they share a doc_id
    or have none. In a group, rows without a doc_id come last and equal ids are ordered by content.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    rows = saved(docs.select("*", order.alias("_order"), F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    members = rows.select("_row", "_order").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("_order", "_row")).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks, repeats as repeated rows."""
    return mixing.take(docs, jobs.SOURCE_WEIGHTS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with begin and end ids, and whether decoding restores the text."""
    coded = piece_bpe.encode_and_decode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
