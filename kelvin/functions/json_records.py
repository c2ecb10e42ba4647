"""Framing and typing of JSON readings.

Archive files and stream payloads carry JSON values written back to back
(``{...}{...}``), sometimes one per line, sometimes malformed.  Spark's JSON
reader and ``from_json`` silently keep only the first value of such text, so
framing needs its own step:

* Fast path (JVM, whole-stage codegen): a line without ``[``, ``]`` or control
  characters is wrapped as ``[line]`` and checked with ``json_array_length``.
  Without brackets in the line, only the wrapper's own ``]`` can close the
  array, so a length of exactly 1 proves the line is one complete JSON value.
* Slow path (Arrow-batched pandas UDF): packed, bracketed or malformed lines
  are framed with Python's C-accelerated ``raw_decode``.  Every other row is
  passed to Python as null, so the Python worker only does real work on the
  few lines that need it.

Typing uses ``from_json`` with ``variant`` fields, which keeps each field's JSON
type, keeps decimal numbers exact, and lets the last of duplicate keys win.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON's four white-space characters, as a regex class and as a Python string.
JSON_WS_CLASS = "[ \\t\\r\\n]"
_JSON_WS = " \t\r\n"

RECORD_TYPE = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("record", T.StringType(), False),
        T.StructField("malformed", T.BooleanType(), False),
    ]
)
RECORDS_TYPE = T.ArrayType(RECORD_TYPE, containsNull=False)

# Numeric text accepted for temperature and timestamp: decimal or exponent
# notation with an optional sign, or NaN / Infinity spelled as words.
NUMERIC_TEXT = r"(?i)^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"

# Spark's parser refuses a whole record for a number of more digits than this.
ENDLESS_NUMBER = r"(?<=[:,\[ \t])-?[0-9]{1000,}"

CORE_FIELDS = "device_id variant, temperature variant, timestamp variant"


def _reject_constant(name: str):
    raise ValueError(f"{name} is not a JSON value")


def strict_decoder() -> json.JSONDecoder:
    """A JSON decoder that refuses the NaN / Infinity extensions.  Numbers stay
    text: only where they end matters, and they may be of any length."""
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=str, parse_float=str)


def frame_text(text: str | None, decoder: json.JSONDecoder | None = None):
    """Split one line into the JSON values written back to back on it.

    Returns a list of (position, record, malformed) tuples: one per value,
    with its exact text; none for a blank line; or a single malformed tuple
    holding the whole line when it is not such a sequence.
    """
    if text is None:
        return None
    dec = decoder or strict_decoder()
    n = len(text)
    i = 0
    out = []
    while True:
        while i < n and text[i] in _JSON_WS:
            i += 1
        if i >= n:
            return out
        try:
            _, j = dec.raw_decode(text, i)
        except (ValueError, RecursionError):
            return [(1, text, True)]
        out.append((len(out) + 1, text[i:j], False))
        i = j


@F.pandas_udf(RECORDS_TYPE)
def _frame_udf(lines: pd.Series) -> pd.Series:
    dec = strict_decoder()

    def one(s):
        framed = frame_text(s, dec)
        if framed is None:
            return None
        return [{"position": p, "record": r, "malformed": m} for p, r, m in framed]

    return lines.map(one)


# Ship this module's functions to Python workers by value, so executors need
# only PySpark, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _trim_json_ws(c: Column) -> Column:
    return F.regexp_replace(c, f"^{JSON_WS_CLASS}+|{JSON_WS_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for an empty line or one of JSON white space only."""
    return c.rlike(f"^{JSON_WS_CLASS}*$")


def is_single_value(c: Column) -> Column:
    """JVM-side proof that a line holds exactly one JSON value.

    False means "not proven", not "invalid": such lines go to the slow path.
    Lines with a single quote do, as Spark would take it for a string's quote.
    """
    return (~c.rlike("['\\[\\]\\x00-\\x1f]")) & (
        F.coalesce(F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))), F.lit(-1)) == 1
    )


def json_records(text: Column) -> Column:
    """array<struct<position, record, malformed>> of the JSON values in ``text``.

    Null text gives null; blank text an empty array.
    """
    blank = is_blank(text)
    slow_input = F.when(text.isNotNull() & ~blank & ~is_single_value(text), text)
    single = F.array(
        F.struct(
            F.lit(1).cast("int").alias("position"),
            _trim_json_ws(text).alias("record"),
            F.lit(False).alias("malformed"),
        )
    )
    empty = F.array().cast(RECORDS_TYPE)
    # Python answers every line that it gets, so the others needn't be checked again.
    return F.coalesce(_frame_udf(slow_input), F.when(blank, empty).when(text.isNotNull(), single))


def is_object(record: Column) -> Column:
    """For a record already framed as one valid JSON value: is it an object?"""
    return F.substring(record, 1, 1) == "{"


def core_fields(record: Column) -> Column:
    """struct<device_id, temperature, timestamp> of variants for an object record.

    Absent fields are SQL null; JSON null is a variant null.
    """
    return F.from_json(F.regexp_replace(record, ENDLESS_NUMBER, "0"), CORE_FIELDS)


# JSON type names by the leading word of ``schema_of_variant``.
_VARIANT_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def json_type(v: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or
    array; null for SQL null."""
    lookup = F.create_map(*[F.lit(x) for kv in _VARIANT_TYPES.items() for x in kv])
    head = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    return F.when(v.isNotNull(), F.coalesce(lookup[head], F.lit("number")))


def _number_text(text: Column, name: str, value: Column) -> Column:
    """The number of a top-level field as written, which parsing would round or
    reformat. Inner objects may have a field of that name too, so the number must
    equal the parsed ``value``."""
    found = F.regexp_extract_all(text, F.lit(f'"{name}"{JSON_WS_CLASS}*:{JSON_WS_CLASS}*([-+.0-9eE]+)'), F.lit(1))
    number = F.try_variant_get(value, "$", "double")
    return F.try_element_at(F.filter(found, lambda n: n.try_cast("double") == number), F.lit(-1))


def with_field_forms(df: DataFrame, fields: str, names: list[str], text: str = "payload",
                     spelled: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Add, for each variant field ``fields.<n>``, its JSON type as ``_<n>_t``
    and its text as ``_<n>_s`` (a string's own text, a number of the JSON ``text`` without
    loss, a boolean as JSON text).  Later steps refer to these columns by name, so each field
    is inspected once per row.

    Numbers keep their value when parsed, except for those that become doubles; only
    these, and the ``spelled`` fields, whose spelling matters, are looked up in the text."""
    cols = {}
    for n in names:
        v = F.col(fields)[n]
        parsed = F.try_variant_get(v, "$", "string")
        cols[f"_{n}_t"] = json_type(v)
        if n in spelled:
            changed = (cols[f"_{n}_t"] == "number") & ((F.schema_of_variant(v) != "BIGINT") | (parsed == "0"))
        else:
            changed = F.schema_of_variant(v) == "DOUBLE"
        cols[f"_{n}_s"] = F.coalesce(F.when(changed, _number_text(F.col(text), n, v)), parsed)
    return df.withColumns(cols)


def drop_field_forms(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(*[f"_{n}_{k}" for n in names for k in ("t", "s")])


def _t(n: str) -> Column:
    return F.col(f"_{n}_t")


def _s(n: str) -> Column:
    return F.col(f"_{n}_s")


def device_text(n: str = "device_id") -> Column:
    """Field ``n`` as device text: a string verbatim, a number or boolean as
    JSON text; null otherwise."""
    return F.when(_t(n).isin("string", "number", "boolean"), _s(n))


def device_text_any(n: str = "device_id") -> Column:
    """Device text for the hot path: any non-null value; objects as JSON."""
    return F.when(_t(n).isin("string", "number", "boolean", "object", "array"), _s(n))


def _numeric_text(n: str) -> Column:
    """The text of a JSON number, or numeric text in a string; null otherwise."""
    return F.when(
        (_t(n) == "number") | ((_t(n) == "string") & _s(n).rlike(NUMERIC_TEXT)), F.trim(_s(n))
    )


def numeric_double(n: str) -> Column:
    """The double of a JSON number or of numeric text (NaN and infinities
    included); null otherwise."""
    return _numeric_text(n).try_cast("double")


def numeric_decimal(n: str) -> Column:
    """Exact decimal(38,18) of a JSON number or numeric text, rounded half up.

    Null for non-numeric values, NaN, infinities and values with 20 or more
    integer digits.
    """
    d = _numeric_text(n).try_cast("decimal(38,18)")
    return F.when(F.abs(d) < F.lit("10000000000000000000").cast("decimal(38,18)"), d)


def is_missing(n: str) -> Column:
    """Field ``n`` is absent or JSON null."""
    return _t(n).isNull() | (_t(n) == "null")
