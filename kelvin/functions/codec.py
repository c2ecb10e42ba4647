"""Stream envelope codecs: strict base64 and UTF-8 checks, all JVM-side.

Spark's base64 decoder is lenient (it accepts missing padding and embedded
spaces), so strictness is enforced with a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64: groups of four from A-Z a-z 0-9 + /, with '=' padding only
# at the end, to a multiple of four characters.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def is_strict_base64(data: Column) -> Column:
    return data.rlike(STRICT_BASE64)


def decoded_bytes(data: Column) -> Column:
    """The bytes of strict base64 text; null when the text is not strict."""
    return F.when(is_strict_base64(data), F.try_to_binary(data, F.lit("base64")))


def decode_status(data: Column) -> Column:
    """'ok', 'bad_base64' or 'bad_utf8' for one envelope's data."""
    raw = decoded_bytes(data)
    return (
        F.when(raw.isNull(), F.lit("bad_base64"))
        .when(~F.is_valid_utf8(raw.cast("string")), F.lit("bad_utf8"))
        .otherwise(F.lit("ok"))
    )


def decoded_text(data: Column) -> Column:
    """UTF-8 text of strict base64 data; null when either check fails."""
    # One reference to the bytes: through when(valid, bytes) each use would decode them again.
    return F.try_validate_utf8(decoded_bytes(data).cast("string"))


def encode_text(text: Column) -> Column:
    """Base64 of the UTF-8 bytes of ``text``, without line breaks (Spark's
    encoder may wrap long output into lines)."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")
