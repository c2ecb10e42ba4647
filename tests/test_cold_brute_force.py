"""Cold-path typing on the odd archive table, checked against a plain
Python reading of the same rules."""

import json
import math
import os
import re

from kelvin.plans import archive as A

NUM = re.compile(r"(?i)^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\s*$")


def _reject(s):
    raise ValueError(s)


def frame(text):
    dec = json.JSONDecoder(parse_constant=_reject, parse_float=str, parse_int=str)
    out, i, n = [], 0, len(text)
    while True:
        while i < n and text[i] in " \t\r\n":
            i += 1
        if i >= n:
            return out
        try:
            v, j = dec.raw_decode(text, i)
        except (ValueError, RecursionError):
            return [("malformed", None)]
        out.append(("ok", v))
        i = j


def number(v, is_number):
    if is_number:
        return float(v)
    if isinstance(v, str) and NUM.match(v):
        s = v.strip().lower().lstrip("+")
        return float(s.replace("infinity", "inf"))
    return None


def test_odd_archive_typing(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {(r["line_id"], r["position"]): r for r in A.typed_archive_readings(spark, d).collect()}
    lines = spark.read.parquet(f"{d}/archive_lines.parquet").select("line_id", "value").collect()
    checked = 0
    for line in lines:
        for pos, (state, v) in enumerate(frame(line["value"]), start=1):
            r = got[(line["line_id"], pos)]
            if state == "malformed" or not isinstance(v, dict):
                assert r["device_id"] is None and r["temperature"] is None and not r["valid"]
                continue
            # Numbers were parsed as their text; _was_number tells them from strings.
            for k in ("temperature", "timestamp"):
                x = v.get(k)
                want = None
                if x is not None:
                    want = number(x, is_number=not isinstance(x, str) or _was_number(line["value"], k, x))
                have = r[k]
                if want is None or have is None:
                    assert want is None and have is None, (line["value"], k, x, have)
                elif math.isnan(want):
                    assert math.isnan(have)
                else:
                    assert have == want, (line["value"], k)
            dev = v.get("device_id")
            if isinstance(dev, str) and not _was_number(line["value"], "device_id", dev):
                assert r["device_id"] == dev
            elif isinstance(dev, bool):
                assert r["device_id"] == ("true" if dev else "false")
            elif dev is None:
                assert r["device_id"] is None
            assert r["valid"] == (r["device_id"] is not None and r["temperature"] is not None
                                  and r["timestamp"] is not None)
            checked += 1
    assert checked > 1000


def _was_number(text, key, value):
    """Whether ``key`` held the JSON number ``value`` (not a string) in ``text``."""
    return re.search(r'"%s"\s*:\s*%s(?=[\s,}])' % (re.escape(key), re.escape(value)), text) is not None
