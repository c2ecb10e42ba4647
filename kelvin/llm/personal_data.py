"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict formats are always reported.  Looser generators propose many more spans,
also overlapping ones; boosted trees judge these by their format and by what
stands around them.  The trees learn from the corpus itself to tell strict finds,
with the marks hidden that make them strict, from all other proposals.  Those
others are not taken as false: accepted is what scores like most strict finds do,
so spellings that strict rules miss are found where they look, and stand, alike.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.boosting import fit_trees, predict

KINDS = ["email", "ip", "card", "phone", "other"]
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = [re.compile(r"\(?[0-9]{2,}\)?(?:[\x20./-]?\(?[0-9]{2,}\)?){2,}"), re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[\w-]{2,64}[\w.-]{0,64}")]
AT = re.compile(r"\x20?(?:@|\(at\)|\[at\])\x20?")
NEAR_ADDRESS = r"[\w.+-]\x20?(?:@|\(at\)|\[at\])\x20?[\w-]{2}"  # in every text with a loose address; quick to look for
FIRST_GROUP = re.compile(r"\(?[0-9]+\)?[\x20./-]?")
ADDRESS = 9  # the feature that tells addresses from numbers
RECALL = 0.9  # of the strict finds, when judged without their marks


def luhn(digits: str) -> bool:
    d = [int(c) for c in reversed(digits)]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of the strict formats, sorted."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        # An address starts with the run of its characters before the sign.
        name = at - len(text[done:at]) + len(text[done:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if name < at else None
        if match:
            done = match.end()
            out.append((name, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c in string.digits for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def proposals(text: str) -> list[tuple[int, int]]:
    return sorted({m.span() for p in LOOSE for m in p.finditer(text)})


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it, whether or not a number has
    its plus sign and however an address spells its at sign."""
    span, before, after = AT.sub("@", text[start:end]), text[max(0, start - 12) : start].removesuffix("+"), text[end : end + 12]
    digits = sum(c in string.digits for c in span)
    groups = re.findall("[0-9]+", span)
    return [
        len(span), digits, len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        span.count("."), span.count("-"), span.count(" "), span.count("("), "@" in span,
        before.endswith(" "), before[-1:].isalnum(), after[:1].isalnum(), after[:1] in " .,\n",
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after), 0 < digits <= 19 and luhn(re.sub("[^0-9]", "", span)),
    ]


def lessons(text: str) -> Iterator[tuple[list[float], bool]]:
    """Features of each proposal, and whether it overlaps a strict find; numbers
    with a plus sign also without their country code."""
    known = strict_spans(text)
    for start, end in proposals(text):
        strict = any(s < end and start < e for s, _, e in known)
        yield features(text, start, end), strict
        if strict and text[start - 1 : start] == "+":
            before, rest = text[max(0, start - 13) : start - 1], FIRST_GROUP.match(text, start).end()
            yield features(before + text[rest : end + 12], len(before), len(before) + end - rest), True


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def fit_judge(docs: DataFrame, recall: float = RECALL) -> tuple[list, np.ndarray]:
    """Trees and thresholds (for numbers, for addresses), learnt from all proposals in
    all documents.  Of a sort without strict finds, or if all proposals are strict finds,
    nothing beyond the strict formats is accepted."""
    proposed = F.col("text").rlike(LOOSE[0].pattern) | F.col("text").rlike(NEAR_ADDRESS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = [], []
            for text in b["text"].to_pylist():
                for seen, strict in lessons(text):
                    x.append([float(v) for v in seen])
                    y.append(strict)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.bool_())], ["x", "y"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b["x"].flatten().to_numpy().reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, ADDRESS].astype(int)), pa.array(predict(trees, x)), b["yes"]], ["kind", "score", "yes"])

    learnt = _texts(docs).where(proposed).mapInArrow(learn, "x array<double>, y boolean")
    examples = learnt.groupBy("x").agg(F.count("y").alias("total"), F.count_if("y").alias("yes")).persist()
    thresholds = np.full(2, np.inf)
    try:
        total, yes = examples.agg(F.sum("total"), F.sum("yes")).first()
        if not yes or yes == total:
            return [0.0], thresholds
        trees = fit_trees(examples)
        scores = examples.where("yes > 0").mapInArrow(score, "kind long, score double, yes long")
        for kind, least in scores.groupBy("kind").agg(F.percentile("score", F.lit(1 - recall), F.col("yes"))).collect():
            thresholds[kind] = least
        return trees, thresholds
    finally:
        examples.unpersist()


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank, end) of every row of ``docs``:
    strict finds, and accepted proposals that overlap none.  ``rank`` indexes
    ``KINDS``; places are code points, ends exclusive.  A null text has none."""
    trees, thresholds = fit_judge(docs)

    def judged(text: str, known: list) -> list[tuple[int, int, int]]:
        free, i = [], 0
        ends = sorted((s, e) for s, _, e in known)
        for start, end in proposals(text):
            while i < len(ends) and ends[i][1] <= start:
                i += 1
            if not any(s < end and start < e for s, e in ends[i : i + 4]):
                free.append((start, end))
        if not free or np.isinf(thresholds).all():
            return []
        x = np.array([features(text, *s) for s in free], float)
        accepted = predict(trees, x) >= thresholds[x[:, ADDRESS].astype(int)]
        return [(s, 4, e) for (s, e), good in zip(free, accepted) if good]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())]))
        for b in batches:
            spans = []
            for text in b["text"].to_pylist():
                known = strict_spans(text)
                spans.append([dict(zip(("start", "rank", "end"), s)) for s in sorted(known + judged(text, known))])
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return _texts(docs).mapInArrow(run, "doc_id long, spans array<struct<start:long,rank:int,end:long>>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, counted and located."""
    found = personal_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.array(*map(F.lit, KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["rank"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])),
        F.sha2(text(F.filter("spans", lambda s: s["rank"] < 4)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        count(4).alias(f"n_{KINDS[4]}"),
    )
