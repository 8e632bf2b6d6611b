"""The four stages that turn a long supplier feed into catalogue rows.

1. ``preprocess``: long to wide, one row per product key (the only shuffle).
2. ``normalise``: translate colour and transmission, re-case the make.
3. ``extract``: split the consumption text into value and unit.
4. ``integrate``: conform to the 18-column catalogue layout.

Stages 2-4 are narrow projections plus joins against a small, broadcast
vocabulary, so the whole chain plans as one exchange on the product key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcat.functions.text import recode_unit, sentence_case, strict_double
from feedcat.functions.vocabulary import translate_color, translate_transmission, vocabulary_is_small
from feedcat.operators.conform import (
    add_constants,
    add_null_columns,
    drop_columns,
    rename_columns,
    select_target,
    split_value_unit,
)
from feedcat.operators.reshape import pivot_attributes
from feedcat.spec import CAR_FEED, CATALOGUE_CONSTANTS, CATALOGUE_NAMES, CATALOGUE_UNFILLED, FeedSpec


def value_column(spec: FeedSpec) -> str:
    return f"extracted-value-{spec.consumption_source}"


def unit_column(spec: FeedSpec) -> str:
    return f"extracted-unit-{spec.consumption_source}"


def preprocess(feed: DataFrame, spec: FeedSpec = CAR_FEED, order: Column | str | None = None) -> DataFrame:
    """Stage 1: one wide row per product key.

    Headers come from the product's first line and each attribute from its
    last line with that exact name; all rows with a NULL key form one product.
    """
    return pivot_attributes(
        feed,
        key=spec.key,
        name=spec.name_col,
        value=spec.value_col,
        attributes=spec.attributes,
        order=order if order is not None else spec.order_col,
        headers=spec.headers,
    )


def normalise(
    df: DataFrame, vocab: DataFrame, spec: FeedSpec = CAR_FEED, broadcast_vocab: bool | None = None
) -> DataFrame:
    """Stage 2: appends ``color``, ``transmissionType`` and ``make``.

    The colour and make source columns are consumed; the transmission text
    stays. Untranslatable values give the text ``'null'``.
    """
    small = vocabulary_is_small(vocab) if broadcast_vocab is None else broadcast_vocab
    out = translate_color(df, spec.color_source, vocab, "color", broadcast=small)
    out = translate_transmission(out, spec.transmission_source, vocab, "transmissionType", broadcast=small)
    out = out.withColumn("make", sentence_case("make_text"))
    return drop_columns(out, ["make_text", spec.color_source])


def extract(df: DataFrame, spec: FeedSpec = CAR_FEED) -> DataFrame:
    """Stage 3: the consumption text becomes value and unit columns.

    The text is cut at every single blank, without trimming; the first two
    pieces are kept.
    """
    return split_value_unit(df, spec.consumption_source)


def integrate(
    df: DataFrame, spec: FeedSpec = CAR_FEED, keep_key: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Stage 4: the 18 catalogue columns in order, optionally after the key
    and the ``carry`` columns.

    ``mileage`` is the mileage text as a double when it is a plain number;
    ``model`` is re-cased like the make; the unit becomes the catalogue's
    unit code; constants and always-empty columns are added.
    """
    out = df.withColumns(
        {
            "mileage": strict_double(spec.mileage_source),
            "model": sentence_case("model_text"),
            "fuel_consumption_unit": recode_unit(F.col(f"`{unit_column(spec)}`")),
        }
    )
    out = rename_columns(out, {"type_name": "model_variant", spec.city_source: "city", spec.car_type_source: "carType"})
    out = add_constants(out, CATALOGUE_CONSTANTS)
    out = add_null_columns(out, {c: "string" for c in CATALOGUE_UNFILLED})
    return select_target(out, ([spec.key] if keep_key else []) + list(carry) + list(CATALOGUE_NAMES))


def catalogue_rows(
    feed: DataFrame,
    vocab: DataFrame,
    spec: FeedSpec = CAR_FEED,
    keep_key: bool = True,
    order: Column | str | None = None,
) -> DataFrame:
    """All four stages: feed lines to (keyed) catalogue rows."""
    return integrate(extract(normalise(preprocess(feed, spec, order), vocab, spec), spec), spec, keep_key)
