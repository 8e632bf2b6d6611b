"""Encodes many texts with a public tokenizer, looking at each word once.

Texts are cut before every single blank between two visible characters. No
token of the usual pre-tokenizers reaches over such a place, so the tokens of
the pieces, one after the other, are the tokens of the whole text. Within a
batch each different piece is encoded once; natural text repeats most of them.

Byte-level BPE files are run by ``tiktoken``, which gives the same ids several
times faster; all others by the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from feedcat.llm.words import WHITESPACE, text_bytes

# Bytes of text whose pieces are encoded together; longer texts are split.
BATCH_BYTES = 32 << 20
PIECES_PER_CALL = 20_000
# First bytes of the white-space characters beyond ASCII (and of many others).
MAYBE_WHITESPACE = (0xC2, 0xE1, 0xE2, 0xE3)
# How byte-level BPE splits a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Encodes as the ``tokenizers`` library does; ``spec`` is the content of a
    tokenizer's JSON file. Special strings inside texts keep that tokenizer's
    default meaning; nothing is added, cut off or padded."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.byte_level, self.token_bytes = _byte_level(json.loads(spec))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text; null texts have none."""
        found, starts = [np.empty(0, np.int64)], np.zeros(len(texts) + 1, np.int64)
        for pieces, codes, starts in self._batches(texts):
            found.append(self._encode(pieces, with_ids=False)[1][codes])
        return _sums(np.concatenate(found), starts)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many belong to each text."""
        found, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        starts = np.zeros(len(texts) + 1, np.int64)
        for pieces, codes, starts in self._batches(texts):
            flat, each = self._encode(pieces)
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(each)]), flat)
            found.append(lists.take(pa.array(codes)).flatten().to_numpy(zero_copy_only=False))
            sizes.append(each[codes])
        return np.concatenate(found), _sums(np.concatenate(sizes), starts)

    def _encode(self, pieces: pa.Array, with_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many belong to each."""
        if self.byte_level:
            return self._encode_joined(pieces)
        flat, each = [np.empty(0, np.uint32)], []
        for k in range(0, len(pieces), PIECES_PER_CALL):
            some = pieces.slice(k, PIECES_PER_CALL).to_pylist()
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            each.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            if with_ids:
                ids = chain.from_iterable(e.ids for e in encoded)
                flat.append(np.fromiter(ids, np.uint32, int(each[-1].sum())))
        return np.concatenate(flat), np.concatenate(each)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encodes pieces as one text and tells their tokens apart by length.
        No token reaches from a visible character over a blank; pieces that
        begin or end otherwise, as a text itself may, are encoded alone."""
        data, offsets = text_bytes(pieces)
        first, last = offsets[:-1], offsets[1:] - 1
        word_next = _solid(data[np.minimum(first + 1, last)], *MAYBE_WHITESPACE)
        joins = (last > first) & (data[first] == ord(" ")) & word_next & _solid(data[last])
        flat, each = [], np.zeros(len(pieces), np.int64)
        ordered = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        together = pieces.take(pa.array(np.flatnonzero(joins)))
        data, offsets = text_bytes(together)
        ids = self.byte_level.encode_to_numpy(data.tobytes().decode(), allowed_special="all")
        ends = np.cumsum(self.token_bytes[ids])
        each[: len(together)] = np.diff(np.searchsorted(ends, offsets, "right"))
        flat.append(ids)
        for k, piece in enumerate(pieces.take(pa.array(np.flatnonzero(~joins))).to_pylist(), len(together)):
            flat.append(self.byte_level.encode_to_numpy(piece, allowed_special="all"))
            each[k] = len(flat[-1])
        # Back to the given order.
        place = np.argsort(ordered)
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(each)]), np.concatenate(flat))
        return lists.take(pa.array(place)).flatten().to_numpy(zero_copy_only=False), each[place]

    def _batches(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """For each batch of pieces: its different pieces, which of them every
        piece is, and where each text's pieces start among all pieces."""
        data, offsets = text_bytes(texts)
        cuts = _piece_starts(data, offsets)
        starts = np.searchsorted(cuts, offsets)
        ends = np.append(cuts[1:], len(data))
        lo = 0
        while lo < len(cuts):
            hi = max(lo + 1, int(np.searchsorted(ends, cuts[lo] + BATCH_BYTES, "right")))
            bounds = np.append(cuts[lo:hi], ends[hi - 1]) - cuts[lo]
            part = np.ascontiguousarray(data[cuts[lo] : ends[hi - 1]])
            pieces = pa.LargeStringArray.from_buffers(hi - lo, pa.py_buffer(bounds), pa.py_buffer(part))
            coded = pieces.dictionary_encode()
            yield coded.dictionary, coded.indices.to_numpy(), starts
            lo = hi


def _byte_level(spec: dict) -> tuple[tiktoken.Encoding | None, np.ndarray]:
    """A byte-level BPE file as a ``tiktoken`` encoding, with the number of
    bytes of each token; None for other tokenizers."""
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
    if not plain or spec.get("normalizer") or model["type"] != "BPE" or model.get("dropout"):
        return None, np.empty(0, np.int64)
    # Such files write visible bytes as themselves and the others as the characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(visible)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        sizes[i] = len(token)
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )
    return encoding, sizes


def _solid(data: np.ndarray, *more: int) -> np.ndarray:
    """Which bytes are neither ASCII white space nor among ``more``."""
    solid = np.ones(256, bool)
    solid[[*WHITESPACE, *more]] = False
    return solid[data]


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of each text that has bytes, and each single blank before a
    character that is certainly visible."""
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        cut[1:-1] = (data[1:-1] == ord(" ")) & _solid(data[:-2]) & _solid(data[2:], *MAYBE_WHITESPACE)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def read_spec(path: str) -> str:
    """Content of a tokenizer's JSON file, read where the job is started; the
    text travels with the tasks, so executors need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
