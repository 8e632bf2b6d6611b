"""The operators of this package, applied to the tables of a data folder.

Each function takes ``(spark, folder)``; ``folder`` holds ``documents``,
``embeddings`` and ``labels`` as Parquet tables. The folder of the tokenizer
files is named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.llm.collocations import collocations
from feedcat.llm.exact_dedup import equal_text_groups
from feedcat.llm.language_id import fit_languages, language
from feedcat.llm.line_dedup import drop_common_lines
from feedcat.llm.nearest_neighbours import nearest_neighbours
from feedcat.llm.packing import pack_documents
from feedcat.llm.quality import fit_quality, quality_score, text_statistics
from feedcat.llm.simhash_dedup import near_duplicate_groups
from feedcat.llm.source_mix import cyclic_weights, mixing_plan
from feedcat.llm.substring_dedup import remove_repeated_passages
from feedcat.llm.token_counts import token_count
from feedcat.llm.top_k_search import top_k, whole_numbers
from feedcat.session import materialise
from feedcat.sources.tables import read_table

# Models learn from documents outside one of this many folds.
FOLDS = 5
TOKEN_LIMIT = 2048
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from learning."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier one holds."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.similarity").alias("score")
    )


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that at least ten of them share."""
    cleaned = drop_common_lines(read_table(spark, folder, "documents"), min_documents=10)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and whether they exceed a training sequence."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with weights 1, 2, 3 by source takes each document, in
    the order of training."""
    docs = read_table(spark, folder, "documents")
    plan = mixing_plan(docs, cyclic_weights(docs))
    return (
        plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.size("positions") * F.col("size")).alias("taken"),
            F.array_min("positions").alias("position"),
        )
        .repartitionByRange(F.col("position").asc_nulls_last(), "doc_id")
        .sortWithinPartitions(F.col("position").asc_nulls_last(), "doc_id")
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return equal_text_groups(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    described = materialise(docs.select("doc_id", text_statistics(F.col("text")).alias("statistics")), "statistics")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = fit_quality(described.where(~held_out(F.col("doc_id"))).join(labels, "doc_id"))
    scored = described.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("statistics"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the five nearest neighbours of every fiftieth vector by cosine."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of two to four words in each language."""
    return collocations(read_table(spark, folder, "documents"))
