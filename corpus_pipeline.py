"""Turns a table of documents into packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.llm.language_id import UNKNOWN, fit_languages, language
from feedcat.llm.line_dedup import drop_common_lines
from feedcat.llm.packing import pack_documents
from feedcat.llm.queries import tokenizer_file
from feedcat.llm.simhash_dedup import near_duplicate_groups
from feedcat.llm.source_mix import cyclic_weights, mixed_documents
from feedcat.session import materialise
from feedcat.sources.tables import read_table

# Stands for a missing document id: larger than any other.
NO_ID = (1 << 63) - 1


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents in none of the languages that the labels name: those
    less like any of them than labelled texts are, null texts and texts without
    a letter."""
    found = language(F.col("text"), fit_languages(docs), known_only=True)
    return docs.where(found["lang"] != UNKNOWN)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that ten or more documents share from all of them. Every
    document stays, an emptied one with an empty text; null texts become empty."""
    cleaned = drop_common_lines(docs, min_documents=10)
    doc = F.col("doc").withField("text", F.col("kept")).withField("n_chars", F.length("kept").cast("long"))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    Missing ids count as the largest. Rows that share an id are documents of
    their own if their texts differ; a row repeated with its text stays once.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    stay = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("doc")).dropDuplicates(["key"])
    return keyed.join(stay, "key", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their weights, in
    the order of training. Documents without a source form one."""
    return mixed_documents(docs, cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048, token ids included. A
    null or empty text has only its end mark."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
