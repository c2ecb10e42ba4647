"""Hot-path classification and items on the odd stream table, checked
against a plain Python reading of the same rules."""

import base64
import binascii
import json
import math
import os
import re
import decimal
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from kelvin.operators import hot as H

B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
NUM = re.compile(r"(?i)^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\s*$")
Q = Decimal(10) ** -18


def _reject(s):
    raise ValueError(s)


def one_object(text):
    dec = json.JSONDecoder(parse_constant=_reject, parse_float=Decimal, parse_int=Decimal)
    try:
        v, j = dec.raw_decode(text.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    if text.lstrip(" \t\r\n")[j:].strip(" \t\r\n"):
        return None
    return v if isinstance(v, dict) else None


def to_dec(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, Decimal):
        d = v
    elif isinstance(v, str) and NUM.match(v):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
    else:
        return None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 19:
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        return d.quantize(Q, rounding=ROUND_HALF_UP)


def classify(data):
    if data is None or not B64.match(data):
        return "failed", None
    try:
        text = base64.b64decode(data, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return "failed", None
    obj = one_object(text)
    if obj is None:
        return "failed", None
    if obj.get("device_id") is None or obj.get("timestamp") is None:
        return "skipped", None
    ts = to_dec(obj["timestamp"])
    temp = obj.get("temperature")
    t = None if temp is None else to_dec(temp)
    if ts is None or (temp is not None and t is None):
        return "failed", None
    dev = obj["device_id"]
    if isinstance(dev, bool):
        dev = "true" if dev else "false"
    elif isinstance(dev, str):
        pass
    elif isinstance(dev, Decimal):
        dev = None
    else:
        dev = "json"
    return "accepted", (dev, ts, t, text, int(ts) + 259200)


def test_odd_stream(spark, data_root):
    rec = spark.read.parquet(os.path.join(data_root, "odd", "sensor_records.parquet"))
    c = H.classify(rec).withColumn("expires_at", H.expires_at(H.F.col("event_ts")))
    rows = c.select("seq", "data", "outcome", "device_id", "event_ts", "temperature", "payload", "expires_at").collect()
    assert rows
    for r in rows:
        outcome, item = classify(r["data"])
        assert r["outcome"] == outcome, r["data"]
        if item:
            dev, ts, t, text, exp = item
            if dev not in (None, "json"):
                assert r["device_id"] == dev
            assert r["event_ts"] == ts
            assert (r["temperature"] is None and t is None) or r["temperature"] == t
            assert r["payload"] == text
            assert r["expires_at"] == exp
