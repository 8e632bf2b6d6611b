"""Column expressions built only from Spark's own functions (no Python UDFs)."""

from feedcat.functions.text import (
    piece,
    recode_unit,
    sentence_case,
    strict_double,
    strip_whitespace,
    whole_number,
)

__all__ = ["piece", "recode_unit", "sentence_case", "strict_double", "strip_whitespace", "whole_number"]
