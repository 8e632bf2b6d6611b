"""Counts the tokens of documents without keeping any token."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedcat.llm.encoding import BATCH_BYTES, TextEncoder, read_spec
from feedcat.llm.words import chunks


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text column as a long; null and empty texts have 0.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library. Texts are
    encoded in batches of about equal bytes, and only lengths come back. Texts
    longer than a batch are split at blanks where no token can cross.
    """
    spec = read_spec(os.fspath(tokenizer_file))

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        encoder = TextEncoder(spec)
        for batch in batches:
            found = [pa.array(encoder.lengths(part), pa.int64()) for (part,) in chunks(batch, text=0, limit=BATCH_BYTES)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.int64())

    return F.arrow_udf(counts, "long")(text)
