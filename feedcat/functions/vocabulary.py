"""Supplier vocabulary: translating supplier text into catalogue text.

A vocabulary table has the columns ``vocabulary``, ``source_text`` and
``target_text``; each (vocabulary, source_text) pair is unique. Matching is
exact: case, blanks, accents and Unicode composition all matter. A supplier
value without an entry (or a NULL value) translates to a fixed default, the
text ``'null'`` in the catalogue.

Translation is a left join against the (small, size-checked, broadcast)
vocabulary, so it runs inside the JVM with no Python worker, and the same
vocabulary can be registered as SQL functions callable by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.operators.joins import BROADCAST_MAX_ROWS, has_at_most
from feedcat.spec import MISSING_TRANSLATION

COLOR = "color"
TRANSMISSION = "transmission"
UNIT = "unit"


def vocabulary_map(vocab: DataFrame, vocabulary: str) -> DataFrame:
    """``source_text -> target_text`` of one vocabulary, one row per source."""
    return (
        vocab.filter(F.col("vocabulary") == F.lit(vocabulary))
        .groupBy("source_text")
        .agg(F.min("target_text").alias("target_text"))
    )


def translate(
    df: DataFrame,
    source: str,
    vocab: DataFrame,
    vocabulary: str,
    output: str,
    default: str | None = MISSING_TRANSLATION,
    broadcast: bool | None = None,
) -> DataFrame:
    """Appends ``output``: the translation of column ``source``.

    Rows are neither added nor removed; a miss or NULL gives ``default``.
    The vocabulary is broadcast when ``broadcast`` is true, or when it is
    None and the vocabulary table is proven small; otherwise both sides are
    shuffled on the text.
    """
    if broadcast is None:
        broadcast = vocabulary_is_small(vocab)
    tag = uuid.uuid4().hex[:8]
    src, tgt = f"_src_{tag}", f"_tgt_{tag}"
    mapping = vocabulary_map(vocab, vocabulary).select(F.col("source_text").alias(src), F.col("target_text").alias(tgt))
    if broadcast:
        mapping = F.broadcast(mapping)
    joined = df.join(mapping, df[source] == mapping[src], "left")
    translated = F.coalesce(F.col(tgt), F.lit(default)) if default is not None else F.col(tgt)
    return joined.withColumn(output, translated).drop(src, tgt)


def vocabulary_is_small(vocab: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when the whole vocabulary table is proven small enough to broadcast."""
    return has_at_most(vocab, max_rows)


def translate_color(
    df: DataFrame, source: str, vocab: DataFrame, output: str = "color", broadcast: bool | None = None
) -> DataFrame:
    return translate(df, source, vocab, COLOR, output, broadcast=broadcast)


def translate_transmission(
    df: DataFrame, source: str, vocab: DataFrame, output: str = "transmissionType", broadcast: bool | None = None
) -> DataFrame:
    return translate(df, source, vocab, TRANSMISSION, output, broadcast=broadcast)


# SQL function names under which each vocabulary is registered.
SQL_FUNCTIONS = {COLOR: "translate_color", TRANSMISSION: "translate_transmission"}
VOCABULARY_VIEW = "feedcat_vocabulary"


def register_vocabulary_functions(
    spark: SparkSession,
    vocab: DataFrame,
    functions: dict[str, str] | None = None,
    default: str = MISSING_TRANSLATION,
) -> dict[str, str]:
    """Registers one SQL function per vocabulary, callable by name from SQL.

    Each is a SQL function over a temporary view of the vocabulary, so Spark
    plans its calls as a join, with no Python in the way. Returns the mapping
    from vocabulary to function name.
    """
    functions = functions or SQL_FUNCTIONS
    vocab.select("vocabulary", "source_text", "target_text").createOrReplaceTempView(VOCABULARY_VIEW)
    for vocabulary, name in functions.items():
        spark.sql(
            f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(label STRING) RETURNS STRING
            RETURN coalesce(
                (SELECT min(v.target_text) FROM {VOCABULARY_VIEW} v
                 WHERE v.vocabulary = '{vocabulary}' AND v.source_text = label),
                '{default}')
            """
        )
    return dict(functions)
