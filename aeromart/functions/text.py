"""Column expressions for null checks, string normalization and label encoding."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_non_empty(*column_names: str) -> Column:
    """Return true where none of the given string columns is null or empty."""
    return F.expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND `{name}` <> ''" for name in column_names
        )
    )


def all_not_null(*column_names: str) -> Column:
    """Return true where none of the given columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def normalize_phone(contact: Column) -> Column:
    """Normalize a phone number to `+` and its Unicode digits, dropping any extension after a lowercase `x`."""
    digits = F.regexp_replace(F.substring_index(contact, "x", 1), r"\P{Nd}+", "")
    return F.nullif(F.concat(F.lit("+"), digits), F.lit("+"))


def encode_labels(label: Column, values: Mapping[str, int]) -> Column:
    """Map a label to its integer in `values`, or to null if there is no exact match."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(values))), "map<string, int>"), label
    )
