"""Language-model scores by prediction by partial matching.

Each byte of a text is predicted from the five before it, across the spaces
between words, with counts from the training documents.  Where a context has not
seen the byte, the model escapes to the next shorter one and leaves out the bytes
already ruled out.  A context and the byte after it form a path of six bytes, held
as one number; all that the shorter contexts have seen follows from the counts of
the paths.

Documents are first turned into lists of word numbers, each block of them with
its own small vocabulary of words and of paths.  Only vocabularies meet the
corpus-wide tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.staging import staged

ORDER = 5
START = b"\0" * (ORDER - 1) + b" "  # stands before each document
BLOCK_WORDS = 2_000_000
CHUNK_WORDS = 200_000  # spelled out at a time
GROUP_PATHS = 50_000_000  # of blocks that are looked up together, or as many as the model has
BUCKETS = 251  # of paths, by the last two bytes of their context
END = b""  # the token that closes each document; no word is empty
FOLDS, HELD_OUT = 7, 2
COUNTED = pa.list_(pa.int64())
ROW = [("part", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("words", pa.binary()), ("word", pa.binary()), ("number", pa.int32()), ("n", pa.int64()), ("bucket", pa.int32()), ("paths", COUNTED), ("counts", COUNTED)]


def packed(numbers: np.ndarray) -> bytes:
    """Seven bits of each number to a byte, the lowest first; all bytes of a number but
    its last have the eighth bit set."""
    sizes = 1 + sum((numbers >= 1 << b).astype(np.int64) for b in (7, 14, 21, 28))
    starts = np.cumsum(sizes) - sizes
    out = np.empty(sizes.sum(), np.uint8)
    for k in range(sizes.max(initial=0)):
        has = np.flatnonzero(sizes > k)
        out[starts[has] + k] = numbers[has] >> 7 * k & 127 | (sizes[has] > k + 1) << 7
    return out.tobytes()


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that ``packed`` made bytes of."""
    starts = np.flatnonzero(np.append(True, data[:-1] < 128)) if len(data) else np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts) if len(data) else starts


class Speller:
    """Turns documents, given as word numbers, into the paths of their bytes."""

    def __init__(self, words: list[bytes]):
        # The end is a zero byte; the start of the next document follows it.
        pieces = [b"\0" + START if w == END else w + b" " for w in words]
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def paths(self, documents: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(place of the first document, paths, end of each document in them),
        for some documents at a time.  The last ``ORDER`` paths before each end
        belong to the next document's start and don't count."""
        first, size = 0, 0
        for i, words in enumerate(documents, 1):
            size += len(words)
            if size >= CHUNK_WORDS or i == len(documents):
                yield first, *self._paths(documents[first:i])
                first, size = i, 0

    def _paths(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        words = np.concatenate(documents)
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[words] - ends + sizes, sizes) + np.arange(ends[-1])
        text = np.concatenate([np.frombuffer(START, np.uint8), self.letters[at]]).astype(np.int64)
        paths = text[ORDER:].copy()
        for i in range(1, ORDER + 1):  # the nearest byte of the context is the highest
            paths |= text[ORDER - i : len(text) - i] << 8 * (ORDER + 1 - i)
        return paths, ends[np.cumsum([len(d) for d in documents]) - 1]


def _summed(paths: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each path once, sorted, with the sum of its counts."""
    known, at = np.unique(np.concatenate(paths), return_inverse=True)
    return known, np.bincount(at, np.concatenate(counts), len(known)).astype(np.int64)


def _counted(speller: Speller, documents: list[np.ndarray], held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The paths of all documents, with their count in those not held out."""
    found, counts = [], []
    for first, paths, ends in speller.paths(documents):
        sizes = np.diff(ends, prepend=0)
        train = np.repeat(~held_out[first : first + len(ends)], sizes)
        real = np.ones(len(paths), bool)
        real[(ends[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
        seen, n = np.unique(paths[real & train], return_counts=True)
        other = np.unique(paths[real & ~train])
        found += [seen, other]
        counts += [n, np.zeros(len(other), np.int64)]
    return _summed(found, counts)


def _in_buckets(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted paths by bucket, and the bucket of each in that order."""
    bucket = (paths >> 8 * (ORDER - 1)) % BUCKETS
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents as word numbers, and each block's words and paths with their
    counts in training documents.  Blocks close after ``BLOCK_WORDS`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 24

        def block(rows: list) -> Iterator[pa.RecordBatch]:
            numbers = {w: i for i, (w, _) in enumerate(Counter(chain.from_iterable(r[2] for r in rows)).most_common())}
            lists = [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for _, _, words in rows]
            train = [words for words, (_, held_out, _) in zip(lists, rows) if not held_out]
            counts = np.bincount(np.concatenate(train), minlength=len(numbers)) if train else np.zeros(len(numbers), np.int64)
            for i in range(0, len(rows), 500):
                ids, outs, _ = zip(*rows[i : i + 500])
                yield _rows(part=[part] * len(ids), doc_id=ids, held_out=outs, words=list(map(packed, lists[i : i + 500])))
            known = list(numbers)
            for i in range(0, len(known), 50_000):
                words = known[i : i + 50_000]
                yield _rows(part=[part] * len(words), word=words, number=np.arange(i, i + len(words), dtype=np.int32), n=counts[i : i + len(words)])
            paths, counts = _counted(Speller(known), lists, np.array([r[1] for r in rows], bool))
            order, buckets = _in_buckets(paths)
            used, starts = np.unique(buckets, return_index=True)
            yield _rows(part=[part] * len(used), bucket=used.astype(np.int32), paths=np.split(paths[order], starts[1:]), counts=np.split(counts[order], starts[1:]))

        rows, size = [], 0
        for b in batches:
            for doc_id, held_out, text in zip(b["doc_id"].to_pylist(), b["held_out"].to_pylist(), b["text"].to_pylist()):
                words = [*(text or b"").lower().split(), END]
                rows.append((doc_id, held_out, words))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield from block(rows)
                    rows, size, part = [], 0, part + 1
        if rows:
            yield from block(rows)

    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold == HELD_OUT).alias("held_out"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "part long, doc_id long, held_out boolean, words binary, word binary, number int, n long, bucket int, paths array<long>, counts array<long>")


def _rows(**columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in ROW], [n for n, _ in ROW])


def _pairs(paths: DataFrame) -> np.ndarray:
    """How often each byte (column) follows each other one (row) in training."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 16)
        for b in batches:
            path = b["paths"].flatten().to_numpy()
            seen += np.bincount(path >> 8 * ORDER << 8 | path & 255, b["counts"].flatten().to_numpy(), 1 << 16)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"pair": at, "n": seen[at].astype(np.int64)})

    out = np.zeros(1 << 16)
    for pair, n in paths.select("paths", "counts").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(256, 256)


def log_chances(paths: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each path after its context.

    ``paths`` are distinct and hold all that training has seen after contexts
    with the same last two bytes as theirs; ``pairs`` are the counts of
    ``_pairs``."""
    last, letter = paths >> 8 * ORDER, paths & 255
    single, follows = pairs.sum(0), pairs > 0
    # For each length of context: the byte's count; the sum of counts and escapes,
    # and the number of bytes, seen there; the sum that these bytes have in the
    # next shorter context, where they are ruled out.
    levels = [(single[letter], single.sum() + (single > 0).sum(), (single > 0).sum(), 0)]
    levels.append((pairs[last, letter], (pairs + follows).sum(1)[last], follows.sum(1)[last], (follows @ (single + 1))[last]))
    for k in range(2, ORDER + 1):
        known, first, at = np.unique(paths >> 8 * (ORDER + 1 - k) << 8 | letter, return_index=True, return_inverse=True)
        n = np.bincount(at, counts, len(known))
        _, context = np.unique(known >> 8, return_inverse=True)
        sums = [np.bincount(context, (n > 0) * x)[context][at] for x in (n + 1, np.ones(len(n)), levels[-1][0][first] + 1)]
        levels.append((n[at], *sums))
    out, unseen = np.zeros(len(paths)), np.ones(len(paths), bool)
    ruled_out, bytes_out = 0, 0
    for n, total, size, shorter in reversed(levels):
        total, left = np.broadcast_to(total - ruled_out, len(paths)), np.broadcast_to(size - bytes_out, len(paths))
        hit = unseen & (n > 0)
        out[hit] += np.log10(n[hit] / total[hit])
        unseen &= ~hit
        escape = unseen & (left > 0)
        out[escape] += np.log10(left[escape] / total[escape])
        ruled_out, bytes_out = shorter, size
    out[unseen] -= np.log10(256 - levels[0][2])
    return out


def _model(paths: DataFrame) -> DataFrame:
    """``(bucket, paths, scores)``: every path of the corpus, scored."""
    pairs = paths.sparkSession.sparkContext.broadcast(_pairs(paths))

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size, merged = [], 0, 0
        for b in batches:
            known.append((b["paths"].flatten().to_numpy(), b["counts"].flatten().to_numpy()))
            size += len(known[-1][0])
            if size > 2 * merged + 1_000_000:
                known = [_summed(*zip(*known))]
                size = merged = len(known[0][0])
        path, counts = _summed(*zip(*known))
        scores = log_chances(path, counts, pairs.value)
        for i in range(0, len(path), 100_000):
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([key[0].as_py()], pa.int32()), "paths": [path[i : i + 100_000]], "scores": pa.array([scores[i : i + 100_000]], pa.list_(pa.float32()))})

    return paths.select("bucket", "paths", "counts").groupBy("bucket").applyInArrow(run, "bucket int, paths array<long>, scores array<float>")


def _looked_up(paths: DataFrame, model: DataFrame) -> DataFrame:
    """``(part, bucket, scores)``: scores of the paths of each block, in their order.

    The model is sent to groups of blocks that have as many paths as itself or more, so
    its copies never outweigh what they are for."""

    def run(own: pa.Table, model: pa.Table) -> pa.Table:
        known, scores = (model[c].combine_chunks().flatten().to_numpy() for c in ("paths", "scores"))
        order = np.argsort(known)
        lists = own["paths"].combine_chunks()
        found = scores[order][np.searchsorted(known[order], lists.flatten().to_numpy())]
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy())).astype(np.int32)
        return pa.table({"part": own["part"], "bucket": own["bucket"], "scores": pa.ListArray.from_arrays(pa.array(ends), pa.array(found))})

    own_size, size = (t.agg(F.sum(F.size("paths"))).first()[0] or 0 for t in (paths, model))
    groups = max(1, own_size // max(size, GROUP_PATHS))
    own = paths.select("part", "bucket", "paths", F.pmod(F.xxhash64("part"), F.lit(groups)).cast("int").alias("group"))
    model = model.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return own.groupBy("bucket", "group").cogroup(model.groupBy("bucket", "group")).applyInArrow(run, "part long, bucket int, scores array<float>")


class Places:
    """Finds the places of numbers in an array that holds each of them once:
    a hash table with linear probing, many times faster than binary search."""

    def __init__(self, known: np.ndarray):
        self.known, self.bits = known, (2 * len(known)).bit_length()
        self.table = np.full(1 << self.bits, -1, np.int32)
        left, slots = np.arange(len(known), dtype=np.int32), self._slots(known)
        while len(left):
            free = self.table[slots] < 0
            self.table[slots[free]] = left[free]
            lost = self.table[slots] != left
            left, slots = left[lost], (slots[lost] + 1) % len(self.table)

    def _slots(self, x: np.ndarray) -> np.ndarray:
        return (x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, x: np.ndarray) -> np.ndarray:
        slots = self._slots(x)
        out = self.table[slots]
        left = np.flatnonzero(self.known[out] != x)
        while len(left):
            slots[left] = (slots[left] + 1) % len(self.table)
            out[left] = self.table[slots[left]]
            left = left[self.known[out[left]] != x[left]]
        return out


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``) under a model of
    those whose id, as text, has a CRC-32 that leaves another remainder by 7
    than 2.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by single words with add-one smoothing) and ``score``
    (by partial matching, of the lower-cased text with one space after each word
    and the end).  A null text is empty: an end alone.  Rows with null ids train
    and are scored as if their id were an empty text."""
    numbered = staged(_numbered(docs), "numbered")
    own, paths = numbered.where("word is not null"), numbered.where("bucket is not null")
    words = staged(own.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, known = words.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    model = staged(_model(paths), "model")
    scored = staged(_looked_up(paths, model), "scored_paths")
    smoothed = float((total or 0) + known + 1)
    looked_up = own.select("part", "number", "word").join(words, "word")

    def run(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        of_paths, texts = (texts.filter(pc.is_valid(texts[c])) for c in ("scores", "words"))
        vocabulary = vocabulary.sort_by("number")
        counts, spelled = vocabulary["n"].to_numpy(), vocabulary["word"].to_pylist()
        scores = of_paths.sort_by("bucket")["scores"].combine_chunks().flatten().to_numpy().astype(float)
        lists = texts["words"].combine_chunks()
        ids = unpacked(np.frombuffer(b"".join(lists.to_pylist()), np.uint8))
        ends = np.append(0, np.flatnonzero(ids == spelled.index(END)) + 1)
        base, seen = (np.add.reduceat(v[ids], ends[:-1]) for v in (np.log10((counts + 1) / smoothed), (counts > 0).astype(np.int64)))
        speller, documents, score = Speller(spelled), np.split(ids, ends[1:-1]), []
        known, _ = _counted(speller, documents, np.zeros(len(documents), bool))
        places = Places(known[_in_buckets(known)[0]])
        for _, path, stops in speller.paths(documents):
            path[(stops[:, None] - np.arange(1, ORDER + 1)).ravel()] = places.known[0]
            spans = np.column_stack([np.append(0, stops[:-1]), stops - ORDER]).ravel()
            score.append(np.add.reduceat(scores[places.of(path)], spans)[::2])
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": np.diff(ends), "n_known": seen, "base_score": base, "score": np.concatenate(score)})

    texts = numbered.where("words is not null").select(F.col("part").alias("block"), "doc_id", "held_out", "words")
    texts = texts.unionByName(scored.withColumnRenamed("part", "block"), allowMissingColumns=True)
    out = texts.groupBy("block").cogroup(looked_up.groupBy("part")).applyInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return out.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total or 0).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, by words and by partial matching."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
