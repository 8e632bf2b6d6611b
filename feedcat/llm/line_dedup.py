"""Drops lines that many documents share, such as menus and legal notes.

Documents are taken in batches. Each batch's line hashes become a sorted run of
``(line, documents)``; lines already known to be common are taken out by an
anti-join, since they need no more merging. When a level holds
``RUNS_PER_LEVEL`` runs, they are merged into one run of the next level, and
lines that have reached the limit move to the common ones. The runs are tables
in the shared checkpoint folder, so later batches can be added at the cost of
their own lines.

Everything is a DataFrame operation; the texts pass through one shuffle at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.session import scratch_path

BATCHES = 4
RUNS_PER_LEVEL = 2
WHITESPACE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Document counts of lines, in levels of sorted runs."""

    def __init__(self, spark: SparkSession, min_documents: int):
        self.spark, self.min_documents = spark, min_documents
        self.root = scratch_path(spark, "line-runs")
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Takes a batch with a row (``line``) for each line of each document."""
        counts = lines.groupBy("line").agg(F.count("*").alias("documents"))  # before the join, so no line is hot there
        if self.settled:
            counts = counts.join(self.common(), "line", "left_anti")
        self._keep(counts, 0)
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            runs, self.levels[level] = self.levels[level], []
            self._keep(reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("documents").alias("documents")), level + 1)
            level += 1

    def common(self) -> DataFrame:
        """``line`` of all lines found in enough documents of merged runs."""
        return reduce(DataFrame.unionByName, self.settled)

    def finish(self) -> DataFrame:
        """Merges what is left of all levels and returns the common lines."""
        runs = [run for level in self.levels for run in level]
        self.levels = [[]]
        if len(runs) > 1:
            self._keep(reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("documents").alias("documents")), 0)
        return self.common()

    def _keep(self, counts: DataFrame, level: int) -> None:
        path = f"{self.root}/{self.written}"
        self.written += 1
        counts.sortWithinPartitions("line").write.parquet(path)
        run = self.spark.read.parquet(path)
        self.settled.append(run.where(F.col("documents") >= self.min_documents).select("line"))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run.where(F.col("documents") < self.min_documents))


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_characters: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All columns of ``docs`` as the struct ``doc``, with ``n_lines``,
    ``n_dropped`` and ``kept``, the text without its common lines.

    Lines end at line feeds; they are compared without white space at their
    ends and without regard to the case of A-Z. A line of at least
    ``min_characters`` found in ``min_documents`` documents or more goes from
    all of them. A null or empty text is one empty line. Each row counts as a
    document, whatever its id. Lines are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(
        F.xxhash64(id_column, text).alias("row"), F.struct("*").alias("doc"), text.alias("text")
    )
    root = scratch_path(docs.sparkSession, "lines")
    keyed.select(
        "row",
        F.transform(F.split("text", "\n", -1), lambda line: _line_hash(line, min_characters)).alias("lines"),
        F.pmod("row", F.lit(BATCHES)).alias("batch"),
    ).write.partitionBy("batch").parquet(root)
    hashed = docs.sparkSession.read.schema("row long, lines array<long>, batch int").parquet(root)

    runs = LineRuns(docs.sparkSession, min_documents)
    for batch in range(BATCHES):
        own = hashed.where(F.col("batch") == batch)
        runs.add(own.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null"))
    drops = (
        hashed.select("row", F.posexplode("lines").alias("at", "line"))
        .join(runs.finish().distinct(), "line")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("at")).alias("drops"))
    )
    lines = F.split("text", "\n", -1)
    return keyed.join(drops, "row", "left").select(
        "doc",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("drops").isNull(), F.col("text"))
        .otherwise(F.array_join(_without(lines, F.col("drops")), "\n"))
        .alias("kept"),
    )


def _line_hash(line: Column, min_characters: int) -> Column:
    bare = F.btrim(line, F.lit(WHITESPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    key = F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, CAPITALS, SMALL))
    return F.when(F.char_length(bare) >= min_characters, F.xxhash64(key))


def _without(items: Column, drops: Column) -> Column:
    """The items whose positions are not in the sorted array ``drops``: the
    stretches between them, in time proportional to the items."""
    both = F.struct(
        items.alias("items"), F.concat(F.array(F.lit(-1)), drops, F.array(F.size(items))).alias("borders")
    )
    # The one-element array makes Spark split the text once, not per stretch.
    return F.transform(
        F.array(both),
        lambda d: F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.size(d["borders"]) - 1),
                lambda i: F.slice(
                    d["items"],
                    F.element_at(d["borders"], i) + 2,
                    F.element_at(d["borders"], i + 1) - F.element_at(d["borders"], i) - 1,
                ),
            )
        ),
    )[0]
