"""Secret scan: known credential formats, and long tokens that look random.

Known formats are found by pattern.  Any other long token is put to a battery
of randomness tests: how evenly it uses the alphabet of its encoding
(chi-squared), how often it changes between the halves of that alphabet (runs),
and whether neighbouring characters are related (serial correlation).  A token
counts as a secret if ordinary text would hardly ever be that even, under a
false-discovery limit over all tokens of the document in which longer tokens,
on which the tests have more power, weigh more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.native import find_spans, let, total

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the narrowest: the first whose alphabet covers a token is its
# own.  The last number is how often two characters of ordinary text written in
# that alphabet coincide.
ENCODINGS = [
    ("hex", DIGITS + "abcdef", 0.13),
    ("upper-case hex", DIGITS + "ABCDEF", 0.13),
    ("letters", LOWER, 0.075),
    ("capitals", UPPER, 0.075),
    ("base32", "234567" + UPPER, 0.075),
    ("alphanumeric", DIGITS + LOWER, 0.072),
    ("capitals with digits", DIGITS + UPPER, 0.072),
    ("mixed letters", UPPER + LOWER, 0.065),
    ("mixed alphanumeric", DIGITS + UPPER + LOWER, 0.065),
    ("base64", DIGITS + UPPER + LOWER + "+/_=-", 0.065),
]

# Of the finds, how many may be ordinary text.  At 0.05, made-up keys of 32
# characters are found in nearly all short documents, and those of 40 also among
# 20 long words; at 0.001 most of either are lost.
FALSE_SHARE = 0.05


def _tail(z: Column) -> Column:
    """Normal upper tail probability, by a closed form good to a few percent."""
    q = F.exp(-0.717 * F.abs(z) - 0.416 * z * z) / 2
    return F.when(z >= 0, q).otherwise(1 - q)


def _changes_z(bits: Column) -> Column:
    """Score of the number of runs in a text of 0s and 1s against chance."""
    n = F.length(bits).cast("double")
    ones = F.length(F.replace(bits, F.lit("0"), F.lit("")))
    runs = 1 + F.length(bits) * 2 - F.length(F.replace(bits, F.lit("01"), F.lit("0"))) - F.length(F.replace(bits, F.lit("10"), F.lit("1")))
    pairs = 2.0 * ones * (n - ones)
    spread = pairs * (pairs - n) / (n * n * (n - 1))
    return F.when(spread > 0, (runs - 1 - pairs / n) / F.sqrt(spread)).otherwise(F.lit(99.0))


def _serial_z(places: Column) -> Column:
    """Score of the correlation between neighbouring numbers against chance."""
    n = F.size(places)

    def of(apart: Column) -> Column:
        add = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
        spread = add(F.transform(apart, lambda x: x * x))
        shared = add(F.zip_with(F.slice(apart, F.lit(1), n - 1), F.slice(apart, F.lit(2), n - 1), lambda x, y: x * y))
        return F.when(spread > 0, (n * shared / spread + 1) / F.sqrt(n)).otherwise(F.lit(99.0))

    return let(total(places) / n, lambda mean: let(F.transform(places, lambda x: x - mean), of))


def _text_chance(token: Column) -> Column:
    """Chance that ordinary text looks as random as ``token``; 1 where the runs
    or the serial correlation show that it isn't."""
    characters = F.array_remove(F.split(token, ""), "")

    def tested(code: Column) -> Column:
        k, n = F.length(code["alphabet"]).cast("double"), F.length(token).cast("double")
        places = F.transform(characters, lambda c: F.position(c, code["alphabet"]) - 1)
        halves = lambda at: F.array_join(F.transform(at, lambda x: F.when(2 * x >= k, "1").otherwise("0")), "")
        squares = F.aggregate(
            F.array_distinct(characters),
            F.lit(0.0),
            lambda a, c: a + F.pow(F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
        )
        excess = k * code["coincide"] - 1
        chi = k / n * squares - n
        of_text = (chi - (k - 1) - (n - 1) * excess) / F.sqrt(2 * (k - 1) + 4 * (n - 1) * excess)
        of_random = (chi - (k - 1)) / F.sqrt(2 * (k - 1))
        related = let(places, lambda at: (F.abs(let(halves(at), _changes_z)) >= 3) | (F.abs(_serial_z(at)) >= 3))
        return F.when((of_random < 3) & ~related, _tail(-of_text)).otherwise(F.lit(1.0))

    known = [F.when(token.rlike(f"^[{a}]+$"), F.struct(F.lit(a).alias("alphabet"), F.lit(c).alias("coincide"))) for _, a, c in ENCODINGS]
    return let(F.coalesce(*known), tested)


def random_tokens(text: Column, false_share: float = FALSE_SHARE) -> Column:
    """Spans of tokens that pass the randomness tests, of which at most the
    given share is expected to be ordinary text."""

    def selected(tokens: Column) -> Column:
        length = F.aggregate(tokens, F.lit(0.0), lambda a, t: a + t["end"] - t["start"]) / F.size(tokens)
        weighed = let(
            length,
            lambda mean: F.transform(
                tokens,
                lambda t: F.struct(
                    (let(t["value"], _text_chance) * mean / (t["end"] - t["start"])).alias("chance"), t["start"].alias("start"), t["end"].alias("end")
                ),
            ),
        )

        def step_up(ranked: Column) -> Column:
            passed = F.transform(ranked, lambda t, i: F.when(t["chance"] <= false_share * (i + 1) / F.size(ranked), i + 1).otherwise(0))
            return F.slice(ranked, F.lit(1), F.array_max(passed))

        return let(F.sort_array(weighed), step_up)

    none = F.array().cast("array<struct<chance:double,start:bigint,end:bigint>>")
    return let(find_spans(text, TOKEN), lambda t: F.when(F.size(t) > 0, selected(t)).otherwise(none))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of (start, rank, end), sorted; ``rank``
    indexes ``KINDS``, ``end`` is exclusive, both ends in code points.  Spans of
    different kinds may overlap.  A null text has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def of(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))

    assigned = F.filter(find_spans(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 6)
    return F.sort_array(
        F.concat(
            of(assigned, "assign"),
            of(find_spans(text, ACCESS), "access"),
            of(find_spans(text, HEX), "hex"),
            of(random_tokens(text), "random"),
        )
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each secret, wherever its characters occur, replaced by
    ``mark``; longer secrets first, as they may hold shorter ones."""
    values = F.array_distinct(
        F.transform(spans, lambda s: let(s["end"] - s["start"], lambda n: F.struct((-n).alias("order"), F.substring(text, (s["start"] + 1).cast("int"), n.cast("int")).alias("value"))))
    )
    return F.aggregate(F.sort_array(values), text, lambda t, v: F.replace(t, v["value"], F.lit(mark)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, counted and located."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", F.explode(F.array(secret_spans(F.col("text")))).alias("s"))
    known = F.filter("s", lambda s: s["rank"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("s", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS if k != "random"),
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("s")).alias("spans"),
        count("random").alias("n_random"),
    )
