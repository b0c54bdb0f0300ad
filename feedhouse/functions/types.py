"""Column types named in free text by feed mappings, and how to validate a field against one.

A mapping row names its type as text such as ``NUMBER(38,0)``, ``VARCHAR(25)``,
``decimal(12,2)``, ``DATE``, ``TIMESTAMP_NTZ(9)`` or ``BOOLEAN``, in any case.
A field is text from a delimited file; it converts only when it has the exact
form of its type, so a number or date with surrounding spaces fails. Decimals
round half up to their scale; text longer than its declared length fails.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted forms of a field's text, per kind of type.
NUMBER_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FLOAT_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
BOOLEAN_FORM = r"(?i)^(true|false)\z"

_DECIMAL = re.compile(r"^(NUMBER|DECIMAL|NUMERIC)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?$")
_INTEGER = re.compile(r"^(INT|INTEGER|BIGINT|SMALLINT|TINYINT|BYTEINT)$")
_TEXT = re.compile(r"^(VARCHAR|CHAR|CHARACTER|NCHAR|NVARCHAR|STRING|TEXT)\s*(?:\(\s*(\d+)\s*\))?$")
_TIMESTAMP = re.compile(r"^(TIMESTAMP_NTZ|TIMESTAMP|DATETIME)\s*(?:\(\s*\d+\s*\))?$")
_FLOAT = re.compile(r"^(FLOAT|FLOAT4|FLOAT8|DOUBLE|DOUBLE PRECISION|REAL)$")


@dataclass(frozen=True)
class FieldType:
    """A mapped column type: its Spark type, text form and optional length bound."""

    spark_type: T.DataType
    form: str | None
    max_length: int | None = None

    def convert(self, text: Column) -> Column:
        """The typed value, or NULL when the text is NULL or does not fit."""
        if isinstance(self.spark_type, T.StringType):
            return text
        if isinstance(self.spark_type, T.BooleanType):
            return F.lower(text).try_cast(T.BooleanType())
        return text.try_cast(self.spark_type)

    def fits(self, text: Column) -> Column:
        """True when the text is NULL or converts; never NULL itself."""
        if isinstance(self.spark_type, T.StringType):
            ok = F.lit(True) if self.max_length is None else F.char_length(text) <= F.lit(self.max_length)
        else:
            ok = text.rlike(self.form) & self.convert(text).isNotNull()
        return text.isNull() | F.coalesce(ok, F.lit(False))


def parse_type(text: str) -> FieldType:
    """The field type a mapping's type text names."""
    t = " ".join(text.strip().upper().split())
    if m := _DECIMAL.match(t):
        precision = int(m.group(2)) if m.group(2) else 38
        scale = int(m.group(3)) if m.group(3) else 0
        return FieldType(T.DecimalType(precision, scale), NUMBER_FORM)
    if _INTEGER.match(t):
        return FieldType(T.DecimalType(38, 0), NUMBER_FORM)
    if m := _TEXT.match(t):
        bound = int(m.group(2)) if m.group(2) else (1 if m.group(1) in ("CHAR", "CHARACTER", "NCHAR") else None)
        return FieldType(T.StringType(), None, bound)
    if t == "DATE":
        return FieldType(T.DateType(), DATE_FORM)
    if _TIMESTAMP.match(t):
        return FieldType(T.TimestampNTZType(), TIMESTAMP_FORM)
    if t == "BOOLEAN":
        return FieldType(T.BooleanType(), BOOLEAN_FORM)
    if _FLOAT.match(t):
        return FieldType(T.DoubleType(), FLOAT_FORM)
    raise ValueError(f"unsupported column type {text!r}")
