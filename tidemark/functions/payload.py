"""Expressions that read event payloads, which are stored as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed_payload(payload: Column | str) -> Column:
    """The payload as a variant; null unless it is a JSON object."""
    parsed = F.try_parse_json(payload)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def payload_text(value: Column, path: str) -> Column:
    """The text at a path of a variant; null for anything but text."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def payload_number(value: Column, path: str) -> Column:
    """The whole number at a path of a variant; null for anything else, text included."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "BIGINT", F.try_variant_get(value, path, "bigint"))


def payload_elements(value: Column, path: str) -> Column:
    """The elements of the array at a path of a variant; null unless it is an array."""
    return F.try_variant_get(value, path, "array<variant>")
