"""Packing of tokenised documents into training sequences.

Documents are placed one by one, as they come.  Each goes on top of the open
sequence whose fill level makes the sum of the squared numbers of sequences per
level smallest (sum-of-squares rule), which keeps levels varied so that later
documents find a fitting gap.  Documents longer than a sequence first fill
whole ones.  What is left open at the end of a partition is cut to fit, the
last tokens into sequences whose length is a power of two, so nothing is padded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000  # per Python worker; more are encoded again
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# Latin letters, then ASCII signs other than the apostrophe.
PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([!-&(-/:-@\[-`{-~]*)")


class WordTokens(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins what stands on its two
    sides, so a text's tokens are those of the parts between its spaces; these
    are remembered."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.parts: dict[str, bytes] = {}
        # The tokenizer writes each byte as a visible character: these as
        # themselves, the others, in order, from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self.units = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in visible)}

    def __missing__(self, text: str) -> bytes:
        self[text] = ids = self._learn(text)
        return ids

    def encode(self, text: str) -> bytes:
        words = text.split(" ")
        if len(self) > CACHED_WORDS:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, words))

    def _learn(self, text: str) -> bytes:
        """Plain words, with signs behind them or not, go straight to the
        merging step, letters and signs apart; the rest takes the whole way."""
        plain = PLAIN.fullmatch(text)
        if plain:
            return b"".join(self._merged(part) for part in plain.groups() if part)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, part: str) -> bytes:
        part = part.lower()
        if part not in self.parts:
            units = part.encode().decode("latin-1").translate(self.units)
            self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(units)], "<u4").tobytes()
        return self.parts[part]


_words: dict[str, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """One per Python worker, so that tasks share what it remembers."""
    if definition not in _words:
        _words.clear()
        _words[definition] = WordTokens(definition)
    return _words[definition]


class Packer:
    """Places pieces of documents; ``done`` collects finished sequences, each a
    list of (document, start, ids)."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)  # open sequences per fill level
        self.open: list[list] = [[] for _ in range(size + 1)]
        self.done: list[list] = []

    def add(self, document: tuple, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.size:
            self.done.append([(document, start, ids[start : start + self.size])])
            start += self.size
        if start < len(ids):
            self._place((document, start, ids[start:]), len(ids) - start)

    def _place(self, piece: tuple, n: int) -> None:
        # Change in the sum of squares when a sequence rises from level h to
        # h + n; level 0 (a new sequence) and full ones count nothing.
        rise = 2 * self.levels[n:] + 1
        rise[-1] = 0
        fall = 1 - 2 * self.levels[: self.size - n + 1]
        fall[0] = 0
        cost = np.where(self.levels[: self.size - n + 1] > 0, rise + fall, np.iinfo(np.int64).max)
        cost[0] = rise[0]
        h = len(cost) - 1 - int(cost[::-1].argmin())  # the fullest of equal ones
        sequence = [*self.open[h].pop(), piece] if h else [piece]
        self.levels[h] -= h > 0
        if h + n == self.size:
            self.done.append(sequence)
        else:
            self.levels[h + n] += 1
            self.open[h + n].append(sequence)

    def finish(self) -> None:
        """Empty the open sequences into full ones, from the fullest, and the
        rest into sequences of 2048, 1024, ... tokens as needed."""
        left = [p for level in reversed(self.open) for sequence in level for p in sequence]
        total = sum(len(ids) for _, _, ids in left)
        sizes = [self.size] * (total // self.size) + [1 << b for b in reversed(range(self.size.bit_length())) if total % self.size >> b & 1]
        left.reverse()
        for size in sizes:
            sequence = []
            while size:
                document, start, ids = left.pop()
                sequence.append((document, start, ids[:size]))
                if len(ids) > size:
                    left.append((document, start + size, ids[size:]))
                size -= len(sequence[-1][2])
            self.done.append(sequence)
        self.open, self.levels[:] = [[] for _ in range(self.size + 1)], 0


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 4096) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them, one row per piece.

    ``ids`` holds the piece's tokens as little-endian 32-bit numbers, ``start``
    how many of its document's tokens come before it, ``offset`` its place in
    sequence ``sequence_id``.  ``tokenizer`` is the tokenizer's definition
    (JSON), ``end_id`` closes each document, ``size`` is a power of two.  A null
    text counts as empty and gives the end token alone.  Rows with equal or null
    ids are packed like any other.  Nothing is shuffled: every input partition
    is packed by itself and wastes no token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokens(tokenizer), Packer(size)
        end, number = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 33

        def finished() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in packer.done:
                offset = 0
                for (doc_id, tokens), start, ids in sequence:
                    rows.append((doc_id, start, len(ids), ids.tobytes(), tokens, number, offset))
                    offset += len(ids)
                number += 1
            packer.done.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in PIECE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)

        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                ids = np.frombuffer(words.encode(text.as_py() or "") + end, "<u4")
                packer.add((doc_id, len(ids)), ids)
                if len(packer.done) >= 256:
                    yield finished()
        packer.finish()
        yield finished()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECE)


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's definition from a folder, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
