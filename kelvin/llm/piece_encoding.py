"""Encoding and decoding with a merge-type SentencePiece model.

Instead of merging pairs step by step, the encoder looks for the one sequence of
pieces that merging would give.  At each place it takes the longest piece of the
vocabulary that starts there (all found in one pass by an Aho-Corasick
automaton) and is compatible with the piece before it; where there is none it
goes back, and marks the place in a bitfield as one that no right sequence
passes.  Two pieces are compatible if merging their joint text gives them again.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
NORMAL, CONTROL, BYTE = 1, 3, 6  # kinds of pieces in the model format
CACHED_WORDS = 1_000_000
BLOCK = 1 << 14  # characters whose pieces are looked up at once


class PieceModel:
    """Encoder and decoder of one model, given as the bytes of its file.

    Takes models of type BPE with byte fallback, no text normalisation, a space
    put in front, and pieces that hold a space only in front or alone."""

    def __init__(self, model: bytes):
        m = model_format.ModelProto.FromString(model)
        plain = {p.piece: i for i, p in enumerate(m.pieces) if p.type == NORMAL}
        fits = (
            m.trainer_spec.model_type == model_format.TrainerSpec.BPE
            and m.trainer_spec.byte_fallback
            and not m.normalizer_spec.precompiled_charsmap
            and m.normalizer_spec.add_dummy_prefix
            and not m.normalizer_spec.remove_extra_whitespaces
            and not any(p.type == 4 for p in m.pieces)
            and not any(SPACE in p.lstrip(SPACE) for p in plain)
        )
        if not fits:
            raise ValueError("the encoder doesn't support this kind of model")
        self.ids = plain
        self.score = {p: m.pieces[i].score for p, i in plain.items()}
        self.text = {i: p for p, i in plain.items()}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(m.pieces) if p.type == BYTE}
        self.longest = max(map(len, plain))
        self.found = ahocorasick.Automaton()
        for p, i in plain.items():
            self.found.add_word(p, (len(p), i))
        self.found.make_automaton()
        # Line ends are in no piece, so words end there too.
        ends = "" if any("\n" in p for p in plain) else "\n"
        self.words = re.compile(f"{SPACE}+[^{SPACE}{ends}]*|[^{SPACE}{ends}]+|\n")
        self.compatible = lru_cache(1 << 20)(self._compatible)
        self.borders: dict[tuple[int, int], list] = {}
        self.known: dict[str, bytes] = {}
        raw = {i: p.piece.replace(SPACE, " ").encode() for i, p in enumerate(m.pieces)}
        raw |= {i: bytes([b]) for b, i in self.bytes.items()} | {i: b"" for i, p in enumerate(m.pieces) if p.type == CONTROL}
        self.raw = [raw[i] for i in range(len(m.pieces))]
        self.unknown = " ⁇ ".encode()
        self.raw[m.trainer_spec.unk_id] = self.unknown

    def merge(self, text: str) -> tuple[list[str], list[tuple[str, float]], list[tuple[str, float]]]:
        """Pieces by merging the best pair of neighbours, the first of equals;
        and what stood first, and last, with the score of the merge that took
        it up (none for the one that stays)."""
        parts, first, last = list(text), [], []
        while True:
            best = max(
                ((self.score[p], -i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score),
                default=None,
            )
            if best is None:
                return parts, [*first, (parts[0], -math.inf)], [*last, (parts[-1], -math.inf)]
            i = -best[1]
            if i == 0:
                first.append((parts[0], best[0]))
            if i == len(parts) - 2:
                last.append((parts[-1], best[0]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _compatible(self, a: int, b: int) -> bool:
        """Whether merging the text of two pieces gives them again: no merge
        across their border comes before those that build them up.  Runs of
        spaces have equal scores, so there the order is played through."""
        left, right = self.text[a], self.text[b]
        if left[-1] == right[-1] == SPACE:
            return self.merge(left + right)[0] == [left, right]
        for i, j, side in ((a, left, 2), (b, right, 1)):
            if (i, side) not in self.borders:
                self.borders[i, side] = self.merge(j)[side]
        for x, s in self.borders[a, 2]:
            for y, t in self.borders[b, 1]:
                across = self.score.get(x + y)
                if across is not None and across > s and across >= t:  # of equals, the left one comes first
                    return False
        return True

    def _word(self, word: str) -> list[int]:
        if len(word) <= BLOCK:
            return self._search(word, self._pieces(word).__getitem__)
        blocks: dict[int, list] = {}

        def pieces_at(at: int) -> list:
            k = at // BLOCK
            if k not in blocks:
                if len(blocks) > 3:
                    blocks.pop(next(iter(blocks)))
                blocks[k] = self._pieces(word[k * BLOCK : (k + 1) * BLOCK + self.longest])
            return blocks[k][at - k * BLOCK]

        return self._search(word, pieces_at)

    def _pieces(self, text: str) -> list[list]:
        """(length, id) of the pieces that start at each place, by length."""
        out: list[list] = [[] for _ in text]
        for end, piece in self.found.iter(text):
            out[end + 1 - piece[0]].append(piece)
        return out

    def _search(self, word: str, pieces_at: Callable[[int], list]) -> list[int]:
        n, at, before = len(word), 0, -1
        out: list[int] = []
        taken: list[tuple] = []  # (start, pieces there, index of the one taken, piece before)
        failed = bytearray(n // 8 + 1)
        compatible = self.compatible
        while at < n:
            options = pieces_at(at)
            if not options:  # a character without a piece: its bytes, and a fresh start
                out += [p[1][p[2]][1] for p in taken] + [self.bytes[b] for b in word[at].encode("utf-8", "replace")]
                taken, at, before = [], at + 1, -1
                continue
            i = len(options) - 1
            while True:
                while i >= 0:
                    size, piece = options[i]
                    to = at + size
                    if not failed[to >> 3] >> (to & 7) & 1 and (before < 0 or compatible(before, piece)):
                        break
                    i -= 1
                if i >= 0:
                    break
                failed[at >> 3] |= 1 << (at & 7)
                at, options, i, before = taken.pop()
                i -= 1
            taken.append((at, options, i, before))
            at, before = to, piece
        return out + [p[1][p[2]][1] for p in taken]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin and end."""
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = np.array(self._word(w), np.int32).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; each byte that is no part of a character gives a
        replacement character, and the space put in front is taken off."""
        data = b"".join(map(self.raw.__getitem__, ids))
        first = next((i for i in ids if self.raw[i]), -1)
        if self.text.get(first, "").startswith(SPACE):
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


_models: dict[bytes, PieceModel] = {}


def _model(data: bytes) -> PieceModel:
    """One model per Python worker, so that tasks share what it remembers."""
    if data not in _models:
        _models.clear()
        _models[data] = PieceModel(data)
    return _models[data]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs``.  A null
    text counts as empty; equal or null ids make no difference."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = _model(model)
        for b in batches:
            for start in range(0, len(b), 200):
                part = b.slice(start, 200)
                ids = [m.encode(t or "") for t in part["text"].to_pylist()]
                ends = np.append(0, np.cumsum([len(x) for x in ids]))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array([m.decode(x.tolist()) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def read_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A model's file from a folder, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of what they decode to."""
    out = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
