"""Finds near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles, so similar texts differ in few bits. Documents link when
their fingerprints differ in at most ``max_bits`` bits, and linked documents
form groups transitively.

The search uses multi-index hashing. A fingerprint consists of four segments
of 16 bits. For every segment, each fingerprint enumerates the small Hamming
ball around that segment's value (the value and its 16 one-bit changes) and
enters a table under the varied segment together with the other three. Two
fingerprints that differ in one or two bits always meet in some entry, and
their complete distance is verified there. As the key spans all segments, an
entry holds at most 65 different fingerprints however many near copies a group
has, and each entry links its members to one of them instead of in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcat.operators.graph import connected_components
from feedcat.session import materialise

BITS = 64
SEGMENT_BITS = 16
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is the 64-bit pattern as a signed long, ``component_id``
    the smallest id of the group (the row's own if it has no near duplicate).
    Null and blank texts have fingerprint zero and link like any other. A row
    with a null id can link others; a group of such rows only has a null
    component. Other columns are ignored.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    marked = materialise(
        docs.select(
            F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    if max_bits:
        labels = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
        prints = (
            prints.join(labels, F.col("fingerprint") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "fingerprint"))
            .drop("node")
        )
    else:
        prints = prints.withColumn("component", F.col("fingerprint"))
    prints = materialise(prints, "fingerprint-groups")
    smallest = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = prints.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``src, dst``: links that join all fingerprints within ``max_bits``
    (1 or 2) of each other, directly or through others in the same entry."""
    own = F.col("fingerprint")
    variants = [own] + [
        own.bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), segment + bit))
        for segment in range(0, BITS, SEGMENT_BITS)
        for bit in range(SEGMENT_BITS)
    ]
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        prints.repartition(tasks)  # few bytes now, 65 times as many rows next
        .select("fingerprint", F.explode(F.array(*variants)).alias("entry"))
        .groupBy("entry")
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    if max_bits == 1:  # only the fingerprint at the centre is one bit from all others
        entries = entries.where(F.array_contains("members", F.col("entry"))).withColumn("hub", F.col("entry"))
    else:
        entries = entries.withColumn("hub", F.array_min("members"))
    distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    return (
        entries.select(F.explode("members").alias("src"), F.col("hub").alias("dst"))
        .where((F.col("src") != F.col("dst")) & (distance <= max_bits))
        .distinct()
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a long.

    A-Z are lower-cased; words are separated by ASCII white space. Fewer words
    than a shingle has make one shingle together, no words give zero.
    """

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            found = np.zeros(len(batch), np.uint64)
            for i, value in enumerate(batch):
                words = (value.as_py() or "").encode().lower().split()
                if not words:
                    continue
                n = max(1, len(words) - shingle_words + 1)
                votes = np.zeros(BITS, np.int64)
                for start in range(0, n, SHINGLES_AT_ONCE):
                    part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
                    count = min(SHINGLES_AT_ONCE, n - start)
                    shingles = zip(*(part[k : k + count] for k in range(min(shingle_words, len(words)))), strict=True)
                    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
                    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
                    votes += bits.sum(axis=0, dtype=np.int32)
                found[i] = np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0]
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)
