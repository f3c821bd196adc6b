"""Typing and checking the JSON record arrays found in page payloads.

Records are parsed as ``map<string,string>``: JSON numbers and quoted
numbers both arrive as text, a missing key can be told apart from a JSON
null, and nested objects arrive as JSON text for a second, narrow parse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.functions.pages import ANY_LENGTH

from matchform.functions.pages import BAD_SHAPE, BAD_VALUE, MISSING_FIELD

RECORDS = "array<map<string,string>>"


@dataclass(frozen=True)
class Field:
    """One output column read from a record key (and optional nested JSON path)."""

    key: str
    name: str
    type: str = "string"
    path: str | None = None

    def raw(self, record: Column) -> Column:
        value = record[self.key]
        return F.get_json_object(value, self.path) if self.path else value

    def typed(self, record: Column) -> Column:
        raw = self.raw(record)
        return raw if self.type == "string" else raw.try_cast(self.type)


def parse_records(payload: Column) -> Column:
    """The payload as an array of records; null when it is not a JSON array of objects."""
    return F.from_json(payload, RECORDS, ANY_LENGTH)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def fields_present(records: Column, fields: list[Field]) -> Column:
    keys = sorted({f.key for f in fields})
    return F.forall(records, lambda r: _all([F.map_contains_key(r, k) for k in keys]))


def values_typed(records: Column, fields: list[Field]) -> Column:
    """True when every non-null value of a typed field converts to its type."""
    typed = [f for f in fields if f.type != "string"]
    return F.forall(records, lambda r: _all([f.raw(r).isNull() | f.typed(r).isNotNull() for f in typed]))


def records_error(records: Column, fields: list[Field]) -> Column:
    """Why a parsed record array cannot be tabulated, or null."""
    return (F.when(records.isNull(), F.lit(BAD_SHAPE))
             .when(~fields_present(records, fields), F.lit(MISSING_FIELD))
             .when(~values_typed(records, fields), F.lit(BAD_VALUE)))


def typed_records(records: Column, fields: list[Field]) -> Column:
    """Array of structs holding the typed fields of each record."""
    return F.transform(records, lambda r: F.struct(*[f.typed(r).alias(f.name) for f in fields]))
