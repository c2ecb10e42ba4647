"""Removal of passages that occur more than once in a corpus.

Every string of ``width`` bytes that starts at two or more places, in one or
several documents, is removed wherever it occurs.

1. Each such string has an anchor: of its stretches of two fifths of ``width``, the
   one with the smallest hash.  Neighbouring strings mostly share one, so a document
   divides into *contexts* of strings with a common anchor.  Equal strings have equal
   anchors; common phrases are mostly too short to fill one.
2. A context whose anchor is found nowhere else holds no repeat; one that is
   found again as a whole holds nothing but repeats.
3. The rest, mostly around the ends of copied passages, is dealt into shards by
   anchor.  The suffixes of a shard are sorted in files (``suffix_sort``), and
   strings that share ``width`` bytes with a neighbour are repeats.
   An anchor with very many different contexts would overload its shard; its
   strings are counted one by one over the whole cluster instead.

Passages can also be looked for by their number of words.  These go the same way at the
same time, with words in place of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelvin.llm.staging import staged
from kelvin.llm.suffix_sort import sort_suffixes, sort_word_suffixes

BLOCK = 1 << 20  # strings of a document handled at a time
SHARD_BYTES = 4 << 20
HOT_CONTEXTS = 5000  # different contexts of one anchor that a shard takes
ID = "doc_id long, text_hash long"
RUNS = f"{ID}, first long, last long, by_word boolean"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))  # where bytes.split() cuts
_powers: dict[int, np.ndarray] = {}


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, in bytes, as ``bytes.split`` finds them."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    return edges[::2], edges[1::2]


def _least_in_windows(keys: np.ndarray, window: int) -> np.ndarray:
    """The smallest key of each ``window`` neighbouring ones."""
    reach = 1
    while 2 * reach <= window:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - window + reach], keys[window - reach :])


def rolling_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each stretch of ``length`` codes."""
    n = len(codes)
    for f in (_FACTOR, _INVERSE):
        if len(_powers.get(int(f), ())) < n:
            _powers[int(f)] = np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * n, f)))
    sums = np.append(np.uint64(0), np.cumsum(codes * _powers[int(_FACTOR)][:n]))
    return _mixed((sums[length:] - sums[:-length]) * _powers[int(_INVERSE)][: n - length + 1])


def contexts(text: bytes | list[bytes], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (anchor, hash of the whole context, first and last string), for
    strings of ``width`` bytes or, if ``text`` is a list, words."""
    anchor = max(1, width * 2 // 5)
    for base in range(0, len(text) - width + 1, BLOCK):
        part = text[base : base + BLOCK + width - 1]
        if isinstance(part, bytes):
            codes, size = _CODES[np.frombuffer(part, np.uint8)], 1
        else:
            codes = np.fromiter(map(xxhash.xxh3_64_intdigest, part), np.uint64, len(part))
            part, size = codes.tobytes(), codes.itemsize
        hashes = rolling_hashes(codes, anchor)
        # Smallest hash of each window, the leftmost of equal ones.
        window, low = width - anchor + 1, np.uint64((1 << 21) - 1)
        keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        count = len(codes) - width + 1
        at = (_least_in_windows(keys, window) & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], count) - 1
        whole = np.fromiter((xxhash.xxh3_64_intdigest(part[a * size : (b + width) * size]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
        yield hashes[at[first]].view(np.int64), whole.view(np.int64), first + base, last + base


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in column)


def _packed(first: np.ndarray, last: np.ndarray, by_word: bool) -> np.ndarray:
    """A context's strings as one number, as very many of these are shuffled."""
    return first << 22 | (last - first) << 1 | int(by_word)


def _unpacked(run: Column) -> list[Column]:
    first, more = F.shiftright(run, 22), F.shiftright(run, 1).bitwiseAND((1 << 21) - 1)
    return [first.alias("first"), (first + more).alias("last"), (run.bitwiseAND(1) == 1).alias("by_word")]


def _all_contexts(docs: DataFrame, width: int, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts, rows = [], []
            for i, text in enumerate(_texts(b["text"])):
                for by_word in (False, True) if words else (False,):
                    for p in contexts(text.split(), words) if by_word else contexts(text, width):
                        parts.append((p[0], p[1], _packed(p[2], p[3], by_word)))
                        rows.append(np.full(len(p[0]), i))
            if parts:
                take = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield _batch({"doc_id": b["doc_id"].take(take), "text_hash": b["text_hash"].take(take), **dict(zip(("anchor", "whole", "run"), columns))})

    return docs.mapInArrow(run, f"{ID}, anchor long, whole long, run long")


def _pieces(docs: DataFrame, wanted: DataFrame, width: int, words: int) -> DataFrame:
    """The text of each wanted context."""
    lists = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "hot", "first", "last", "by_word")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, text in enumerate(_texts(b["text"])):
                parts = b["parts"][i].as_py()
                split = text.split() if any(p["by_word"] for p in parts) else []
                same = lambda name: pa.array([b[name][i].as_py()] * len(parts), pa.int64())
                yield _batch(
                    {
                        "doc_id": same("doc_id"),
                        "text_hash": same("text_hash"),
                        "anchor": [p["anchor"] for p in parts],
                        "hot": [p["hot"] for p in parts],
                        "first": [p["first"] for p in parts],
                        "by_word": [p["by_word"] for p in parts],
                        "piece": [b" ".join(split[p["first"] : p["last"] + words]) if p["by_word"] else text[p["first"] : p["last"] + width] for p in parts],
                    }
                )

    return with_texts(docs, lists, "inner").mapInArrow(run, f"{ID}, anchor long, hot boolean, first long, by_word boolean, piece binary")


def with_texts(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``docs`` with what belongs to each of them, null ids included."""
    known = lists.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    same = docs["text_hash"].eqNullSafe(known["of_hash"]) & docs["doc_id"].eqNullSafe(known["of_id"])
    return docs.join(known, same, how).drop("of_id", "of_hash")


def _repeats_among(texts: list[bytes], width: int, by_word: bool) -> tuple[np.ndarray, ...]:
    """Runs of strings found again in ``texts``: which text, first and last start."""
    # Texts are parted by 1 and ended by 0; bytes and words count from 2.
    if by_word:
        numbers: dict[bytes, int] = {}
        parts = [np.array([numbers.setdefault(w, len(numbers) + 2) for w in t.split()], np.int64) for t in texts]
    else:
        parts = [np.frombuffer(t, np.uint8).astype(np.int16) + 2 for t in texts]
    kind = parts[0].dtype
    joined = np.concatenate([x for p in parts for x in (p, np.ones(1, kind))] + [np.zeros(1, kind)])
    order, shared = (sort_word_suffixes if by_word else sort_suffixes)(joined, width)
    sizes = np.array([len(p) for p in parts])
    begin = np.append(0, np.cumsum(sizes + 1)[:-1])
    alike = np.flatnonzero(shared >= width)
    found = np.zeros(len(joined), bool)
    found[order[alike]] = found[order[alike - 1]] = True
    for i in range(len(texts)):
        found[begin[i] + max(0, sizes[i] - width + 1) : begin[i] + sizes[i] + 1] = False  # would reach into the next piece
    edges = np.flatnonzero(np.diff(np.append(False, found).astype(np.int8)))
    a, z = edges[::2], edges[1::2] - 1
    of = np.searchsorted(begin, a, "right") - 1
    return of, a - begin[of], z - begin[of]


def _repeats_in_shards(pieces: DataFrame, shards: int, width: int, words: int) -> DataFrame:
    """Runs of strings of a piece that are found again in its shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {False: ([], [], [], []), True: ([], [], [], [])}
        for b in batches:
            columns = (b[name].to_pylist() for name in ("by_word", "doc_id", "text_hash", "first", "piece"))
            for by_word, *values in zip(*columns):
                for column, value in zip(rows[by_word], values):
                    column.append(value)
        for by_word, (ids, hashes, starts, texts) in rows.items():
            if texts:
                of, a, z = _repeats_among(texts, words if by_word else width, by_word)
                first = np.array(starts)[of]
                pick = lambda values: pa.array([values[i] for i in of], pa.int64())
                yield _batch({"doc_id": pick(ids), "text_hash": pick(hashes), "first": first + a, "last": first + z, "by_word": np.full(len(of), by_word)})

    return pieces.repartition(shards, "anchor").mapInArrow(run, RUNS)


def _repeats_one_by_one(pieces: DataFrame, width: int, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, t in enumerate(b["piece"].to_pylist()):
                by_word = b["by_word"][i].as_py()
                if by_word:
                    split = t.split()
                    h = [xxhash.xxh3_128_digest(b" ".join(split[k : k + words])) for k in range(len(split) - words + 1)]
                else:
                    h = [xxhash.xxh3_128_digest(t[k : k + width]) for k in range(len(t) - width + 1)]
                same = lambda name: pa.array([b[name][i].as_py()] * len(h), pa.int64())
                yield _batch(
                    {"doc_id": same("doc_id"), "text_hash": same("text_hash"), "first": b["first"][i].as_py() + np.arange(len(h)), "by_word": np.full(len(h), by_word), "string": h}
                )

    strings = staged(pieces.mapInArrow(run, f"{ID}, first long, by_word boolean, string binary"), "strings")
    again = strings.groupBy("by_word", "string").count().where("count > 1")
    return strings.join(again, ["by_word", "string"], "left_semi").select("doc_id", "text_hash", "first", F.col("first").alias("last"), "by_word")


def repeated_strings(docs: DataFrame, width: int, words: int = 0) -> DataFrame:
    """Per document with repeats, the runs of starts of repeated strings of ``width``
    bytes and, unless 0, of so many ``words``; the latter's starts count words."""
    found = staged(_all_contexts(docs, width, words), "contexts")
    place = F.struct("doc_id", "text_hash", "run")
    distinct = found.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("at"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("copies").alias("most"))
    shared = staged(distinct.join(variants.where("variants > 1 or most > 1"), "anchor"), "shared_contexts")

    copied = found.join(shared.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    wanted = shared.where("variants > 1").select("at.doc_id", "at.text_hash", *_unpacked(F.col("at.run")), "anchor", (F.col("variants") > HOT_CONTEXTS).alias("hot"))
    pieces = staged(_pieces(docs, wanted, width, words), "pieces")
    hot, size = F.col("hot"), F.sum(F.when(~F.col("hot"), F.length("piece")))
    shards = max(1, -(-(pieces.agg(size).first()[0] or 0) // SHARD_BYTES))
    runs = (
        copied.select("doc_id", "text_hash", *_unpacked(F.col("run")))
        .union(_repeats_in_shards(pieces.where(~hot), shards, width, words))
        .union(_repeats_one_by_one(pieces.where(hot), width, words))
    )
    return runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last", "by_word")).alias("runs"))


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans in order, those that touch or overlap as one."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _without(text: bytes, spans: list[dict]) -> bytes:
    kept, done = [], 0
    for s in spans:
        kept.append(text[done : s["start"]])
        done = s["end"]
    return b"".join(kept) + text[done:]


def remove_repeats(docs: DataFrame, width: int = 400, words: int = 0, passage: int = 0) -> DataFrame:
    """``docs`` without the bytes of repeated strings; of stretches of such strings,
    those with fewer ``words`` stay.

    One row per row: ``doc_id``, ``n_bytes``, ``removed`` (start and end of
    each removed stretch, in bytes, end exclusive), ``rest`` (the bytes left,
    which may cut a character in two), ``prose`` (what is left of them without repeated
    passages of ``passage`` words or more, which may be shorter than ``width``; null if
    that is 0), and all columns of ``docs`` in ``row``.
    A null text counts as empty.  Repeated rows are copies of each other, so
    texts of at least ``width`` bytes lose everything."""
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")]
    found = repeated_strings(docs.select(*key), width, passage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for b in batches:
            removed, rest, prose = [], [], []
            for i, text in enumerate(_texts(b["text"])):
                runs = b["runs"][i].as_py() or []
                own = _joined([(r["first"], r["last"] + width) for r in runs if not r["by_word"]])
                if words:
                    own = [s for s in own if len(text[s["start"] : s["end"]].split()) >= words]
                removed.append(own)
                rest.append(_without(text, own))
                passages = [r for r in runs if r["by_word"]]
                if passages:
                    starts, ends = word_spans(text)
                    more = [(int(starts[r["first"]]), int(ends[r["last"] + passage - 1])) for r in passages]
                    prose.append(_without(text, _joined(more + [(s["start"], s["end"]) for s in own])))
                else:
                    prose.append(rest[-1] if passage else None)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(map(len, _texts(b["text"])), pa.int64()), pa.array(removed, spans), pa.array(rest, pa.binary()), pa.array(prose, pa.binary()), b["row"]],
                ["doc_id", "n_bytes", "removed", "rest", "prose", "row"],
            )

    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.struct(F.lit(0).alias("none"))
    rows = docs.select(*key, row.alias("row"))
    schema = StructType.fromDDL("doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, rest binary, prose binary").add(rows.schema["row"])
    return with_texts(rows, found, "left").mapInArrow(run, schema)


def readable(rest: Column) -> Column:
    """The bytes left of a text as text again.  Bytes of a character that a cut has
    split are dropped; such a text also loses its replacement characters (U+FFFD)."""
    text = rest.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))


def drop_repeated_passages(docs: DataFrame, width: int = 400, words: int = 0) -> DataFrame:
    """``docs``, same columns, with repeated passages of at least ``width`` bytes and so
    many ``words`` cut from the texts.  Documents of which nothing is left are dropped;
    texts that were empty before stay."""
    out = remove_repeats(docs, width, words).where("n_bytes = 0 or length(rest) > 0")
    return out.select(*(readable(F.col("rest")).alias("text") if c == "text" else F.col("doc_id") if c == "doc_id" else F.col(f"row.`{c}`") for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 400 bytes are not repeated, and its
    text without these and all other repeated passages of over 50 words."""
    out = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), passage=51)
    return out.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("rest")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
        readable(F.col("prose")).alias("text"),
    )
