"""Packs documents into training sequences of a fixed number of tokens.

Every partition packs its documents as they come, in bounded space: it keeps a
fixed number of open windows and places each piece where it fits best. When it
fits nowhere, the fullest window is topped up with the piece's beginning and
emitted, and the rest is placed anew. What a partition has left at its end is
joined into full windows; the last one of each partition, less than a window
of tokens, is merged with those of other partitions.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcat.llm.encoding import BATCH_BYTES, TextEncoder, read_spec
from feedcat.llm.words import chunks
from feedcat.session import materialise

COLUMNS = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)
SCHEMA = pa.schema(
    [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (c.split() for c in COLUMNS.split(", "))]
)
# Partitions whose last windows are merged in one task: at most so many windows.
MERGED_PARTITIONS = 1024
ROWS_PER_BATCH = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    open_windows: int = 64,
    keep_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset`` and, with ``keep_ids``, ``ids`` (little-
    endian unsigned 32-bit).

    A document's ids are its text's tokens and then ``end_id``; a null or empty
    text has only the latter. ``start`` counts the document's ids before the
    piece, ``offset`` those before it in its sequence. Pieces of a sequence
    leave no gap; only the last sequence of every ``MERGED_PARTITIONS``
    partitions is not full. Rows that share an id, or have none, are packed
    like others. Other columns are ignored.
    """
    spec = read_spec(os.fspath(tokenizer_file))
    packed = materialise(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
            _pack_partition(spec, sequence_tokens, end_id, open_windows, keep_ids), COLUMNS
        ),
        "packed",
    )
    merged = (
        packed.where("sequence_id < 0")
        .withColumn("part", F.expr(f"(-1 - sequence_id) div {MERGED_PARTITIONS}"))
        .groupBy("part")
        .applyInArrow(_merge(sequence_tokens, keep_ids), COLUMNS)
    )
    pieces = packed.where("sequence_id >= 0").unionByName(merged)
    return pieces if keep_ids else pieces.drop("ids")


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free: list[tuple[int, int]] = []  # room and number of each open window, by room
        self.open: dict[int, list] = {}
        self.opened = 0
        self.full: list[list] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start, n = 0, len(ids)
        while n - start >= self.size:
            self.full.append([(doc_id, start, ids[start : start + self.size], n)])
            start += self.size
        while start < n:
            at = bisect_left(self.free, (n - start, -1))
            if at == len(self.free) and len(self.free) < self.most_open:
                self.free.append((self.size, self.opened))
                self.open[self.opened] = []
                self.opened += 1
            room, window = self.free.pop(at if at < len(self.free) else 0)
            piece = ids[start : start + room]
            self.open[window].append((doc_id, start, piece, n))
            start += len(piece)
            if room > len(piece):
                insort(self.free, (room - len(piece), window))
            else:
                self.full.append(self.open.pop(window))

    def finish(self) -> list:
        """Joins the open windows into full ones; returns what then remains."""
        remaining = [piece for pieces in self.open.values() for piece in pieces]
        self.free, self.open = [], {}
        window, room = [], self.size
        for doc_id, start, ids, n in remaining:
            while len(ids):
                head, ids = ids[:room], ids[room:]
                window.append((doc_id, start, head, n))
                start, room = start + len(head), room - len(head)
                if not room:
                    self.full.append(window)
                    window, room = [], self.size
        return window


def _rows(windows: list[list], numbers: list[int], with_ids: bool) -> Iterator[pa.RecordBatch]:
    rows = []
    for pieces, number in zip(windows, numbers, strict=True):
        offset = 0
        for doc_id, start, ids, n in pieces:
            raw = ids.astype("<u4").tobytes()
            rows.append((doc_id, start, len(ids), zlib.crc32(raw), n, number, offset, raw if with_ids else None))
            offset += len(ids)
        if len(rows) >= ROWS_PER_BATCH:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA)


def _pack_partition(spec: str, size: int, end_id: int, most_open: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        encoder, packer, number = TextEncoder(spec), Packer(size, most_open), 0
        part = TaskContext.get().partitionId()

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal number
            windows, packer.full = packer.full, []
            yield from _rows(windows, [(part << 32) + number + k for k in range(len(windows))], keep_ids)
            number += len(windows)

        for batch in batches:
            for doc_ids, texts in chunks(*batch.columns, limit=BATCH_BYTES):
                ids, counts = encoder.ids(texts)
                at = 0
                for doc_id, n in zip(doc_ids.to_pylist(), counts.tolist(), strict=True):
                    packer.add(doc_id, np.append(ids[at : at + n], np.uint32(end_id)))
                    at += n
                yield from emit()
        rest = packer.finish()
        yield from emit()
        yield from _rows([rest], [-1 - part], True)  # a negative number marks what is merged later

    return run


def _merge(size: int, keep_ids: bool):
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("sequence_id", "descending"), ("offset", "ascending")])
        part = pieces["part"][0].as_py()
        packer = Packer(size, 1)
        packer.open[0] = [
            (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
            for row in pieces.to_pylist()
        ]
        rest = packer.finish()
        windows = packer.full + ([rest] if rest else [])
        numbers = [(1 << 62) + (part << 32) + k for k in range(len(windows))]
        return pa.Table.from_batches(_rows(windows, numbers, keep_ids), SCHEMA)

    return run
