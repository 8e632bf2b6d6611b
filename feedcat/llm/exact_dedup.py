"""Finds documents with equal texts, comparing the texts themselves.

Texts are held in compressed radix (Patricia) tries: an edge carries as many
bytes as its strings have in common, and the node where a text ends stores the
smallest document id seen with it.

1. Every task puts its own texts into a trie. Equal texts meet there, so each
   is shuffled once per task, however many copies the task has seen. When the
   trie exceeds ``HELD_BYTES``, its heaviest subtree is written out and freed.
2. The remaining texts are partitioned by length and content hash and inserted
   in that order into further tries. A subtree (one length and hash) that is
   complete is written out and freed, so a task holds one at a time.
3. Documents get the result of their task's owner, without their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcat.session import materialise

# Stands for a missing document id: larger than any other.
NO_ID = (1 << 63) - 1
# Bytes of texts and entries that a task holds before it writes out a subtree.
HELD_BYTES = 32 << 20
ENTRY_BYTES = 100
WHITESPACE = b" \t\n\x0b\x0c\r"
END = b"\n"  # ends every text in a task's own trie; no normalised text holds it

LOCAL = pa.schema(
    [("doc", pa.int64()), ("owner", pa.int64()), ("sha", pa.string()), ("copies", pa.int64()), ("text", pa.binary())]
)
OWNERS = pa.schema([("owner", pa.int64()), ("sha", pa.string()), ("keep", pa.int64()), ("size", pa.int64())])


def equal_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are equal when identical after every run of ASCII white space is
    replaced by one blank; null counts as empty. ``keep_id`` is the smallest id
    of the group, ``text_sha256`` the digest of the replaced text. A null id
    counts as larger than all others. Rows equal in id and text are all kept.
    Other columns are ignored.
    """
    ids = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    local = materialise(
        docs.select(ids.alias("doc"), F.col(text_column).alias("text")).mapInArrow(
            _own_texts, "doc long, owner long, sha string, copies long, text binary"
        ),
        "task-owners",
    )
    owners = (
        local.where("text is not null")
        .select("owner", "sha", "copies", "text", F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash"))
        .repartition("length", "hash")
        .sortWithinPartitions("length", "hash")
        .mapInArrow(_all_texts, "owner long, sha string, keep long, size long")
        .dropDuplicates(["owner", "sha"])
    )
    found = local.select("doc", "owner", "sha").join(owners, ["owner", "sha"])
    return found.select(
        _id("doc").alias("doc_id"),
        _id("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("doc") == F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _id(column: str):
    return F.when(F.col(column) != NO_ID, F.col(column))


class Node:
    """A trie node; ``label`` is the text on the edge above it."""

    __slots__ = ("label", "below", "smallest", "entries")

    def __init__(self, label: bytes = b""):
        self.label = label
        self.below: dict[int, Node] = {}
        self.smallest = NO_ID
        self.entries: list | None = None  # None unless a text ends here

    def insert(self, text: bytes) -> Node:
        """The node where ``text`` ends, made if it is new."""
        node, at = self, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                return child
            if not text.startswith(child.label, at):
                same = _common(child.label, text, at)
                upper = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.below[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        return node

    def put(self, text: bytes, smallest: int, entry) -> Node:
        node = self.insert(text)
        node.smallest = min(node.smallest, smallest)
        node.entries = node.entries or []
        node.entries.append(entry)
        return node

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        """Every text that ends in this subtree, with its node."""
        stack = [(self, self.label)]
        while stack:
            node, text = stack.pop()
            if node.entries is not None:
                yield text, node
            stack += [(child, text + child.label) for child in node.below.values()]


def _common(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes ``label`` shares with ``text`` from ``at`` on."""
    low, high = 1, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if text.startswith(label[:middle], at) else (low, middle - 1)
    return low


def normalised(text: str | None) -> bytes:
    """UTF-8 text with every run of ASCII white space as one blank."""
    raw = (text or "").encode()
    words = b" ".join(raw.split())
    if not words:
        return b" " if raw else b""
    return b" " * (raw[0] in WHITESPACE) + words + b" " * (raw[-1] in WHITESPACE)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, weights = Node(), {}

    def write_out(first: int) -> Iterator[pa.RecordBatch]:
        """Frees the subtree of the texts with this first byte."""
        held, rows = 0, []
        for text, node in trie.below.pop(first).texts():
            text = text[:-1]
            sha = hashlib.sha256(text).hexdigest()
            rows.append((node.entries[0], node.smallest, sha, len(node.entries), text))
            rows += [(doc, node.smallest, sha, None, None) for doc in node.entries[1:]]
            held += len(text) + ENTRY_BYTES * len(node.entries)
            if held > HELD_BYTES // 8:
                yield _batch(rows, LOCAL)
                held, rows = 0, []
        if rows:
            yield _batch(rows, LOCAL)
        del weights[first]

    for batch in batches:
        for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = normalised(value.as_py()) + END
            node = trie.put(text, doc, doc)
            weights[text[0]] = weights.get(text[0], 0) + ENTRY_BYTES + len(text) * (len(node.entries) == 1)
            if sum(weights.values()) > HELD_BYTES:
                yield from write_out(max(weights, key=weights.get))
    for first in list(weights):
        yield from write_out(first)


def _all_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, current = Node(), None

    def rows() -> list[tuple]:
        found = []
        for _, node in trie.texts():
            size = sum(copies for _, _, copies in node.entries)
            found += [(owner, sha, node.smallest, size) for owner, sha, _ in node.entries]
        return found

    for batch in batches:
        done = []
        owners, shas, copies, texts, lengths, hashes = batch.columns
        for owner, sha, n, text, *key in zip(
            owners.to_pylist(), shas.to_pylist(), copies.to_pylist(), texts, lengths.to_pylist(), hashes.to_pylist(),
            strict=True,
        ):
            if key != current:
                done += rows()
                trie, current = Node(), key
            trie.put(text.as_py(), owner, (owner, sha, n))
        if done:
            yield _batch(done, OWNERS)
    if last := rows():
        yield _batch(last, OWNERS)
