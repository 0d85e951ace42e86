"""UTF-8 JSON payload codec for topic messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def payload_text(value: Column | str) -> Column:
    """Message bytes -> text (UTF-8)."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def decode_payload(value: Column | str, schema: StructType) -> Column:
    """Message bytes -> struct of the payload's fields.

    Every field is read as text: non-string JSON values become their JSON text,
    missing fields are null, extra fields are ignored, and null, empty or
    malformed payloads give null fields.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As an element of an array, a payload with anything before or after its object is malformed as a whole.
    found = F.from_json(F.concat(F.lit("["), payload_text(value), F.lit("]")), ArrayType(schema), strict)
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def encode_payload(fields: list[str] | tuple[str, ...]) -> Column:
    """Columns -> JSON object text; non-ASCII is written as is, nulls are left out."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))
