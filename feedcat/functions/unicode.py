"""Unicode normalisation, which Spark has no built-in function for.

An Arrow-batched pandas UDF; use it on distinct values (a few thousand
labels), not on every feed line.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """NFC composition: a decomposed ``'u' + U+0308`` becomes ``'ü'``."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


@F.pandas_udf(T.StringType())
def without_accents(text: pd.Series) -> pd.Series:
    """Letters without their marks: ``'mét.'`` becomes ``'met.'``."""
    marks = unicodedata.combining
    return text.map(
        lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if not marks(c)) if isinstance(s, str) else None
    )


def loose_key(c: Column) -> Column:
    """Matching key that forgives blanks at the ends, composition and case."""
    from feedcat.functions.text import strip_whitespace

    return F.lower(nfc(strip_whitespace(c)))
