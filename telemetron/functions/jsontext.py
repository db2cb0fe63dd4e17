"""Small JSON-text helpers built from Spark's own JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(value: Column) -> Column:
    """``value`` as a JSON string literal (quoted and escaped); null gives ``null``."""
    wrapped = F.to_json(F.array(value.cast("string")))
    return F.when(value.isNull(), F.lit("null")).otherwise(F.substring(wrapped, F.lit(2), F.length(wrapped) - 2))


def is_json(text: Column) -> Column:
    """True when ``text`` parses as JSON of any type (``null`` included)."""
    return F.try_parse_json(text).isNotNull()


def json_value_or_string(text: Column) -> Column:
    """``text`` on one line when it is valid JSON, else ``text`` as a JSON string; null gives ``null``."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(is_json(text), F.regexp_replace(text, r"[\r\n]+", " "))  # only between JSON's tokens
            .otherwise(json_string(text)))
