"""Licences that documents are under, by an index of rare words and their positions.

Of each licence text, the words that are rarest in the corpus are indexed with their
positions.  Where a document holds such a text, these words lie at the same distance
from their places in the text, so the postings are met by relative position; the text
is accepted if words of enough weight are in place and its mandatory phrases stand near
their places too.  A document may hold any number of licences.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.license_texts import NAMES, TEMPLATES

RAREST = 24  # indexed words of a text, at most half of its words
DRIFT = 12  # words that a text may be longer or shorter than its template
SHARE = 0.5  # of a template's weight that has to be in place
SEPARATORS = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Letters and digits in a row, A-Z lower-cased; every character beyond ASCII is
    a letter."""
    return text.translate(SEPARATORS).split()


def phrase_places(words: list[bytes], phrase: list[bytes], start: int = 0, end: int | None = None) -> list[int]:
    """Where the words of a phrase stand in a row, starting in [start, end)."""
    out, end = [], len(words) if end is None else min(end, len(words))
    try:
        while True:
            start = words.index(phrase[0], start, end)
            if words[start : start + len(phrase)] == phrase:
                out.append(start)
            start += 1
    except ValueError:
        return out


class LicenseIndex:
    """Postings of the rarest words of licence texts."""

    def __init__(self, templates: list[tuple[str, str, list[str]]], rarity: dict[bytes, float]):
        self.rarity, self.postings = rarity, defaultdict(list)
        self.labels, self.weights, self.phrases = [], [], []
        for i, (label, text, phrases) in enumerate(templates):
            words = words_of(text.encode())
            ranked = sorted(set(words), key=lambda w: (-rarity[w], w))
            rarest = set(ranked[: min(RAREST, -(-len(ranked) // 2))])
            self.labels.append(label)
            self.weights.append(sum(rarity[w] for w in rarest))
            self.phrases.append([(phrase_places(words, p)[0], p) for p in (words_of(p.encode()) for p in phrases)])
            for at, w in enumerate(words):
                if w in rarest:
                    self.postings[w].append((i, at))

    def granted(self, words: list[bytes]) -> dict[str, float]:
        """Share of the weight in place for each licence whose text is there."""
        found: dict[str, float] = {}
        offsets = defaultdict(list)
        for place, w in enumerate(words):
            if w in self.postings:
                for i, at in self.postings[w]:
                    offsets[i].append((place - at, w))
        for i, met in offsets.items():
            share, offset = self._best(i, met)
            if share >= max(SHARE, found.get(self.labels[i], 0.0)) and self._verified(i, words, offset):
                found[self.labels[i]] = share
        return found

    def _best(self, i: int, met: list[tuple[int, bytes]]) -> tuple[float, int]:
        """The largest share of the text's weight that is in place, and where."""
        rarity = self.rarity
        met.sort()
        counts, weight, first, best = defaultdict(int), 0.0, 0, (0.0, 0)
        for offset, w in met:
            counts[w] += 1
            weight += rarity[w] * (counts[w] == 1)
            while met[first][0] < offset - DRIFT:
                gone = met[first][1]
                counts[gone] -= 1
                weight -= rarity[gone] * (counts[gone] == 0)
                first += 1
            best = max(best, (min(1.0, weight / self.weights[i]), met[first][0]))
        return best

    def _verified(self, i: int, words: list[bytes], offset: int) -> bool:
        near = ((max(0, offset + at - DRIFT), offset + at + 2 * DRIFT + 1, p) for at, p in self.phrases[i])
        return all(phrase_places(words, p, start, end) for start, end, p in near)


def _texts(column: pa.Array) -> Iterator[list[bytes]]:
    return (words_of(t.as_buffer().to_pybytes()) if t.is_valid else [] for t in column)


def word_rarity(texts: DataFrame, known: frozenset[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of each of the ``known`` words over all ``texts``.
    As many counts reach the driver as words are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = defaultdict(int)
        for b in batches:
            for words in _texts(b["text"]):
                counts[b""] += 1
                for w in known.intersection(words):
                    counts[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    seen = {bytes(w): n for w, n in texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()}
    return {w: math.log(1 + (1 + seen.get(b"", 0)) / (1 + seen.get(w, 0))) for w in known}


def license_scan(docs: DataFrame, templates: list | None = None, names: list | None = None) -> DataFrame:
    """Licences of every row of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, ``n_words``, ``named`` (places of licence names: the label and
    the number of the first word, by place), ``granted`` (licences whose text is there,
    with the share, 0 to 1, of the text's rarest words that are in place, by label).
    A null text has no words."""
    templates, names = templates or TEMPLATES, [(label, words_of(name.encode())) for label, name in names or NAMES]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = frozenset(w for _, text, _ in templates for w in words_of(text.encode()))
    index = LicenseIndex(templates, word_rarity(texts.select("text"), known))
    name_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    text_type = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, named, granted = [], [], []
            for words in _texts(b["text"]):
                places = sorted((at, label) for label, name in names for at in phrase_places(words, name))
                sizes.append(len(words))
                named.append([{"label": label, "word": at} for at, label in places])
                granted.append([{"label": label, "share": share} for label, share in sorted(index.granted(words).items())])
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(sizes, pa.int64()), pa.array(named, name_type), pa.array(granted, text_type)], ["doc_id", "n_words", "named", "granted"]
            )

    return texts.mapInArrow(run, "doc_id long, n_words long, named array<struct<label:string,word:long>>, granted array<struct<label:string,share:double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names in every document, and all licences it is under."""
    found = license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        joined(F.col("named.label")).alias("base_labels"),
        joined(F.concat("named.label", "granted.label")).alias("labels"),
        F.coalesce(F.array_max("granted.share"), F.lit(0.0)).alias("score"),
    )
