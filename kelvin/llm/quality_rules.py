"""Quality rules for documents, after the distribution of what they are made of.

A document is compared with what is usual in its language in two ways: how its
characters divide into classes, and how its words divide into the language's
most common words and all others.  The distance is the Jensen-Shannon
divergence (in bits, 0 to 1) to the nearest of the known languages.  Even clean
prose strays from the usual shares by chance, the more the shorter it is, about as
one over its number of words; the limits allow for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.native import let, total

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Usual shares of the character classes in prose, nearly the same in the four
# languages: spaces, capitals, digits, symbols, other signs; letters are the rest.
SPACE = r"[\x20\x09-\x0D]"
CLASSES = {SPACE: 0.150, r"\p{Lu}": 0.030, "[0-9]": 0.005, "[#*$%&|<>]": 0.0005, r"[!-/:-@\[-`{-~&&[^#*$%&|<>]]": 0.030}

# Usual shares of the most common words of each language among all its words.
COMMON_WORDS = {
    "en": {"the": 0.060, "of": 0.032, "and": 0.028, "to": 0.025, "a": 0.021, "in": 0.020, "is": 0.011, "that": 0.010, "for": 0.009, "it": 0.009},
    "de": {"der": 0.034, "die": 0.033, "und": 0.028, "in": 0.018, "den": 0.012, "von": 0.010, "zu": 0.010, "das": 0.010, "mit": 0.009, "ist": 0.009},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.023, "et": 0.022, "les": 0.020, "des": 0.018, "en": 0.014, "un": 0.011, "du": 0.011, "que": 0.010},
    "es": {"de": 0.060, "la": 0.038, "que": 0.030, "el": 0.028, "en": 0.026, "y": 0.026, "a": 0.020, "los": 0.016, "se": 0.013, "del": 0.012},
}

PLACE_BITS = 30  # of a word's number within its text
MIN_WORDS = 50  # fewer are rejected
# Highest divergence of clean prose: of endless texts, and what is added to it,
# divided by the number of words.  A text with none of the common words is at 0.0924.
MAX_CLASS_DIVERGENCE = 0.020, 2.2
MAX_WORD_DIVERGENCE = 0.050, 12.0


def _count(text: Column, char_class: str) -> Column:
    return F.regexp_count(text, F.lit(char_class)).cast("long")


def plain_spaces(text: Column) -> Column:
    """The text with all ASCII white space as spaces."""
    for c in SPACES[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def word_hashes(spaced: Column) -> Column:
    """Hashes of the words between the spaces of a text."""
    return F.array_remove(F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def repeated_words(hashes: Column, window: int = 3) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or
    more in the text, the first occurrence included; from the words' hashes.

    Windows are first sorted by the upper bits of their hash, packed into one
    long with their place; only those with a neighbour there are then sorted
    by the whole hash.  The cost grows as n log n."""

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window)))))

    def counted(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(windows, i)["hash"], F.lit(False))
        starts = F.transform(F.filter(windows, lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["at"])
        return F.when(F.size(starts) > 0, let(F.sort_array(starts), covered)).otherwise(F.lit(0).cast("long"))

    def repeated(packed: Column) -> Column:
        alike = lambda x, i: F.shiftright(x.bitwiseXOR(F.get(packed, i + 1)), PLACE_BITS) == 0
        first = F.array_compact(F.transform(packed, lambda x, i: F.when(alike(x, i), i)))
        both = lambda at: F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(packed[i], packed[i + 1]))))
        whole = lambda x: let(x.bitwiseAND(F.lit(place)).cast("int"), lambda i: F.struct(window_hash(i).alias("hash"), i.alias("at")))
        return let(
            first,
            lambda at: F.when(F.size(at) > 0, let(F.sort_array(F.transform(both(at), whole)), counted)).otherwise(F.lit(0).cast("long")),
        )

    place = (1 << PLACE_BITS) - 1
    window_hash = lambda i: F.xxhash64(*(hashes[i + k] for k in range(window)))
    pack = lambda i: window_hash(i).bitwiseAND(F.lit(~place)).bitwiseOR(i)
    packed = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - window), pack))
    return F.when(F.size(hashes) >= window, let(packed, repeated)).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def nearest_divergence(counts: Column, size: Column, usual: list[list[float]]) -> Column:
    """Jensen-Shannon divergence in bits from the nearest of several usual
    distributions.  ``counts`` are those of the first classes; what is missing
    to ``size``, or to 1 in a usual distribution, is the last class."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    def between(p: Column, q: Column) -> Column:
        return F.aggregate(F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2), F.lit(0.0), lambda s, x: s + x)

    rest = size - total(counts)
    shares = F.transform(F.concat(counts, F.array(rest)), lambda c: c / F.greatest(size, F.lit(1)))
    known = F.array(*(F.array(*map(F.lit, [*u, 1 - sum(u)])) for u in usual))
    return let(shares, lambda p: F.array_min(F.transform(known, lambda q: between(p, q))))


def quality(docs: DataFrame) -> DataFrame:
    """The measures and verdict of every row, beside its own columns in ``row``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word windows.  ``kept``: neither that nor further from every known
    language than clean prose of the same length.  A null text counts as empty and
    is rejected."""
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    known = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    codes = [F.xxhash64(F.lit(w)) for w in known]

    def of_words(hashes: Column) -> Column:
        common = F.filter(hashes, lambda h: h.isin(codes))
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            repeated_words(hashes).alias("n_repeat_words"),
            let(common, lambda c: F.array(*((F.size(c) - F.size(F.array_remove(c, code))).cast("long") for code in codes))).alias("common"),
        )

    def measured(t: Column) -> Column:
        spaced = plain_spaces(t)
        n_spaces = let(spaced, lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))).cast("long")
        return F.struct(
            F.length(t).cast("long").alias("n_chars"),
            F.array(n_spaces, *(_count(t, c) for c in CLASSES if c != SPACE)).alias("classes"),
            repeated_lines(t).alias("n_dup_lines"),
            let(word_hashes(spaced), of_words).alias("words"),
        )

    rows = docs.select(F.struct("*").alias("row")).select("row", F.explode(F.array(text)).alias("text"))
    m = rows.select("row", F.explode(F.array(measured(F.col("text")))).alias("m"))

    classes = nearest_divergence(F.col("m.classes"), F.col("m.n_chars"), [list(CLASSES.values())])
    usual = [[ws.get(w, 0.0) for w in known] for ws in COMMON_WORDS.values()]
    words_apart = nearest_divergence(F.col("m.words.common"), F.col("m.words.n_words"), usual)
    out = m.select(
        "row",
        F.col("m.words.n_words").alias("n_words"),
        (F.col("m.n_chars") - F.col("m.classes")[0]).alias("word_chars"),
        F.col("m.classes")[3].alias("n_symbols"),
        F.col("m.n_dup_lines").alias("n_dup_lines"),
        F.col("m.words.n_repeat_words").alias("n_repeat_words"),
        classes.alias("class_divergence"),
        words_apart.alias("word_divergence"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    limit = lambda endless, spread: endless + spread / F.greatest(F.col("n_words"), F.lit(1))
    far = (F.col("class_divergence") > limit(*MAX_CLASS_DIVERGENCE)) | (F.col("word_divergence") > limit(*MAX_WORD_DIVERGENCE))
    return out.select("*", failed.alias("base_failed"), (~failed & ~far).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return quality(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_divergence",
        "word_divergence",
    )
