"""Small hand-made feeds for tests. All rows are made up for the tests."""

from __future__ import annotations

FEED_SCHEMA = (
    "seq bigint, delivery_id bigint, line_no int, id string, make_text string, type_name string, "
    "type_name_full string, model_text string, model_type_text string, attribute_name string, "
    "attribute_value string, entity_id string"
)

VOCAB_SCHEMA = "entry_id int, vocabulary string, source_text string, target_text string"


def golden_lines():
    """Three products in 13 lines (one repeated row), with their headers."""
    heads = {
        "1": ("MERCEDES-BENZ", "E 320 CDI", "x", "E 320", "x"),
        "2": ("ALFA ROMEO", "2.0 TS", "x", "SPIDER", "x"),
        "3": ("smart", "pure", "x", None, "x"),
    }
    attrs = [
        ("1", "BodyColorText", "rot mét."),
        ("1", "Km", "100"),
        ("1", "Km", "31900"),
        ("1", "BodyTypeText", "Limousine"),
        ("1", "ConditionTypeText", "Occasion"),
        ("1", "City", "Zürich"),
        ("1", "ConsumptionTotalText", "11.5 l/100km"),
        ("1", "TransmissionTypeText", "Automat"),
        ("2", "BodyColorText", "violett"),
        ("2", "Km", "null"),
        ("2", "ConsumptionTotalText", "null"),
        ("2", "ConditionTypeText", "Neu"),
        ("3", "Warranty", "yes"),
    ]
    rows = []
    for i, (pid, name, value) in enumerate(attrs, start=1):
        rows.append((i, 1, i, pid, *heads[pid], name, value, f"e{i}"))
    rows.append(rows[2])
    return rows


def vocab_rows():
    from feedcat.vocabularies import COLORS, TRANSMISSIONS, UNITS

    out = []
    for vocabulary, entries in (("color", COLORS), ("transmission", TRANSMISSIONS), ("unit", UNITS)):
        for src, tgt in entries.items():
            out.append((len(out) + 1, vocabulary, src, tgt))
    return out
