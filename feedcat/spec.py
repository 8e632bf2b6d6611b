"""Declarative description of a supplier feed and of the catalogue it feeds.

Everything that is specific to one supplier (which headers repeat on every
line, which attribute names are recognised, how wide columns map to catalogue
columns) lives in a frozen :class:`FeedSpec`, so a second supplier needs a new
spec and no new operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Product headers repeated on every feed line, in output order.
HEADERS = ("make_text", "type_name", "type_name_full", "model_text", "model_type_text")

# The 19 attribute names the catalogue job recognises, in output order.
RECOGNISED_ATTRIBUTES = (
    "Properties",
    "InteriorColorText",
    "ConsumptionRatingText",
    "Km",
    "BodyColorText",
    "TransmissionTypeText",
    "Seats",
    "DriveTypeText",
    "City",
    "Ccm",
    "FirstRegMonth",
    "FirstRegYear",
    "FuelTypeText",
    "ConsumptionTotalText",
    "Co2EmissionText",
    "Hp",
    "Doors",
    "BodyTypeText",
    "ConditionTypeText",
)

# The 18 catalogue columns in target order, with their Spark SQL types.
CATALOGUE_COLUMNS = (
    ("carType", "string"),
    ("color", "string"),
    ("condition", "string"),
    ("currency", "string"),
    ("drive", "string"),
    ("city", "string"),
    ("country", "string"),
    ("make", "string"),
    ("manufacture_year", "string"),
    ("mileage", "double"),
    ("mileage_unit", "string"),
    ("model", "string"),
    ("model_variant", "string"),
    ("price_on_request", "string"),
    ("type", "string"),
    ("zip", "string"),
    ("manufacture_month", "string"),
    ("fuel_consumption_unit", "string"),
)
CATALOGUE_NAMES = tuple(name for name, _ in CATALOGUE_COLUMNS)
CATALOGUE_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in CATALOGUE_COLUMNS)
KEYED_CATALOGUE_SCHEMA = "id string, " + CATALOGUE_SCHEMA

# Constant catalogue values written on every row.
CATALOGUE_CONSTANTS = {"mileage_unit": "kilometer", "type": "car", "price_on_request": "false"}

# Catalogue columns the feed never fills.
CATALOGUE_UNFILLED = (
    "condition",
    "currency",
    "drive",
    "country",
    "zip",
    "manufacture_year",
    "manufacture_month",
)

# Text written where a vocabulary has no entry for a supplier value.
MISSING_TRANSLATION = "null"

# The consumption unit the catalogue knows, and the code it is written as.
CONSUMPTION_UNIT = "l/100km"
CONSUMPTION_UNIT_CODE = "l_km_consumption"


@dataclass(frozen=True)
class FeedSpec:
    """How a long attribute feed becomes wide product rows and catalogue rows.

    ``attributes`` maps each wide output column, in order, to the attribute
    name whose value fills it, or to ``None`` for a column that stays NULL.
    """

    key: str = "id"
    headers: tuple[str, ...] = HEADERS
    name_col: str = "attribute_name"
    value_col: str = "attribute_value"
    order_col: str = "seq"
    attributes: tuple[tuple[str, str | None], ...] = field(
        default_factory=lambda: tuple((a, a) for a in RECOGNISED_ATTRIBUTES)
    )
    color_source: str = "BodyColorText"
    transmission_source: str = "TransmissionTypeText"
    consumption_source: str = "ConsumptionTotalText"
    mileage_source: str = "Km"
    city_source: str = "City"
    car_type_source: str = "BodyTypeText"
    missing_translation: str | None = MISSING_TRANSLATION

    @property
    def wide_columns(self) -> tuple[str, ...]:
        return tuple(out for out, _ in self.attributes)

    @property
    def recognised(self) -> tuple[str, ...]:
        """Attribute names that fill some wide column."""
        return tuple(dict.fromkeys(src for _, src in self.attributes if src is not None))


def _shifted_attributes() -> tuple[tuple[str, str | None], ...]:
    # The catalogue's wide layout shifts its last two columns by one:
    # BodyTypeText stays empty, ConditionTypeText carries the body type and
    # the condition attribute is not kept. carType later reads
    # ConditionTypeText, so the catalogue still holds the body type.
    pairs = [(a, a) for a in RECOGNISED_ATTRIBUTES]
    pairs[-2] = ("BodyTypeText", None)
    pairs[-1] = ("ConditionTypeText", "BodyTypeText")
    return tuple(pairs)


# Profile that produces the catalogue's values and layout at every stage.
CAR_FEED = FeedSpec(attributes=_shifted_attributes(), car_type_source="ConditionTypeText")

# Plain pivot: every recognised name in its own column.
CAR_FEED_PLAIN = FeedSpec()
