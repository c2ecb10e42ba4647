"""Operators that look across documents, against brute force on small tables."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from samples import folder_of, odd_documents, prose, with_clashing_columns
from tokenizers import Tokenizer

import corpus_pipeline
from kelvin.llm import language_model, packing, quality_classifier, repeated_passages, simhash, suffix_sort, vector_dedup


def smallest_reachable(ids: list, links: list[tuple[int, int]]) -> list:
    """For each place in ``ids``, the smallest id that links reach."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[find(a)] = find(b)
    least: dict = {}
    for i, x in enumerate(ids):
        if x is not None:
            least[find(i)] = min(x, least.get(find(i), x))
    return [least.get(find(i)) for i in range(len(ids))]


def repeats_by_hand(rows: list[tuple], width: int) -> Counter:
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[k : k + width] for t in texts for k in range(len(t) - width + 1))
    out = Counter()
    for (i, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - width + 1):
            if seen[t[k : k + width]] > 1:
                gone[k : k + width] = True
        rest = bytes(c for c, g in zip(t, gone) if not g)
        out[i, len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(rest).hexdigest()] += 1
    return out


def test_repeated_passages(spark, odd_folder):
    got = repeated_passages.document_repeats(spark, odd_folder).drop("text")
    assert Counter(map(tuple, got.collect())) == repeats_by_hand(odd_documents(), 400)


def test_crowded_anchors_are_counted_one_by_one(spark, monkeypatch, odd_folder):
    monkeypatch.setattr(repeated_passages, "HOT_CONTEXTS", 1)
    got = repeated_passages.document_repeats(spark, odd_folder).drop("text")
    assert Counter(map(tuple, got.collect())) == repeats_by_hand(odd_documents(), 400)


def test_common_phrases_are_no_anchors():
    r = random.Random(5)
    phrase = b"a phrase of some length, such as a notice or the heading of a form, that both texts repeat all over, each time between other bytes"
    texts = [b"".join(r.randbytes(20) + phrase for _ in range(60)) for _ in range(2)]
    a, b = ({int(x) for block in repeated_passages.contexts(t, 400) for x in block[0]} for t in texts)
    assert a and b and not a & b


def test_suffix_order_and_prefixes(monkeypatch):
    monkeypatch.setattr(suffix_sort, "IN_MEMORY", 10)
    monkeypatch.setattr(suffix_sort, "CHUNK", 7)
    r = random.Random(4)
    for letters in (1, 2, 3, 20):
        for _ in range(60):
            text = np.array([r.randrange(1, letters + 1) for _ in range(r.randrange(1, 150))] + [0])
            order, shared = suffix_sort.sort_suffixes(text, 20)
            tails = [tuple(text[i:]) for i in order]
            assert tails == sorted(tails)
            for a, b, n in zip(tails, tails[1:], shared[1:]):
                assert n == min(20, len(os.path.commonprefix([a, b])))


def test_cut_texts_keep_their_columns(spark):
    docs = with_clashing_columns(spark, odd_documents())
    assert repeated_passages.drop_repeated_passages(docs).columns == docs.columns


def test_passages_of_over_fifty_words_are_cut(spark):
    words = "so it was by the sea that we sat all day and saw the old ships go out to the far isles where no one had".split()
    passage = (words * 3)[:55]
    short = " ".join(passage[:45]) + " indeed, notwithstanding considerable misunderstandings"
    docs = [(i, f"{prose(900 + i, 60)} {' '.join(passage[:51])} {prose(950 + i, 60)}") for i in range(5)]
    docs += [(100 + i, f"{prose(800 + i, 60)} {short} {prose(850 + i, 60)}") for i in range(5)]
    got = repeated_passages.drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), width=200, words=51).collect()
    for r in got:
        assert (r.text == dict(docs)[r.doc_id]) if r.doc_id >= 100 else "saw the old ships" not in r.text


@pytest.mark.parametrize("hot", [1, 5000])
def test_text_loses_short_passages_of_over_fifty_words(spark, monkeypatch, tmp_path, hot):
    monkeypatch.setattr(repeated_passages, "HOT_CONTEXTS", hot)
    words = "so it was by the sea that we sat all day and saw the old ships go out to the far isles where no one had".split()
    passage = (words * 3)[:51]
    docs = [(i, f"{prose(900 + i, 60)} {' '.join(passage)}\n{prose(950 + i, 60)}") for i in range(5)]
    docs += [(100 + i, f"{prose(800 + i, 60)} {' '.join(passage[:50])} {prose(850 + i, 60)}") for i in range(5)]
    assert len(" ".join(passage)) < 400
    got = repeated_passages.document_repeats(spark, folder_of(spark, docs, tmp_path)).collect()
    assert len(got) == 10
    for r in got:
        text = dict(docs)[r.doc_id]
        assert r.n_removed == 0 and r.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.text == (text if r.doc_id >= 100 else text.replace(" ".join(passage), ""))


def test_packing_tiles_every_document(spark, odd_folder):
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    want = Counter()
    ids_of = defaultdict(list)
    for i, text in odd_documents():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        ids_of[i].append(ids)
        want[i] += len(ids)
    pieces = packing.document_packing(spark, odd_folder).collect()
    got = Counter()
    sequences = defaultdict(list)
    for p in pieces:
        got[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        assert any(len(ids) == p.doc_tokens and zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for ids in ids_of[p.doc_id])
    assert got == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 4096 or at & (at - 1) == 0


def test_packing_places_where_squares_grow_least():
    packer = packing.Packer(16)
    r = random.Random(1)
    for i in range(300):
        before = packer.levels.copy()
        n = r.randrange(1, 16)
        costs = {}
        for h in range(17 - n):
            if h == 0 or before[h]:
                after = before.copy()
                after[h] -= h > 0
                after[h + n] += h + n < 16
                costs[h] = int((after**2).sum())
        packer.add((i, n), np.zeros(n, "<u4"))
        assert int((packer.levels**2).sum()) == min(costs.values())


def fingerprint_by_hand(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_by_hand(rows: list[tuple], distance: int = 3) -> Counter:
    fps = [fingerprint_by_hand(t or "") for _, t in rows]
    links = [(a, b) for a in range(len(fps)) for b in range(a) if (fps[a] ^ fps[b]).bit_count() <= distance]
    return Counter((i, f"{fp:016x}", c) for (i, _), fp, c in zip(rows, fps, smallest_reachable([i for i, _ in rows], links)))


def test_simhash_groups(spark, tmp_path):
    near = [(500 + i, prose(50, 400) + f" tail{i}") for i in range(40)]
    rows = odd_documents() + near
    got = simhash.document_fingerprints(spark, folder_of(spark, rows, tmp_path)).select("doc_id", "fingerprint", "component_id")
    assert Counter(map(tuple, got.collect())) == simhash_by_hand(rows)


@pytest.mark.parametrize("limit", [4096, 2])
def test_fingerprint_links_of_close_numbers(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    r = random.Random(8)
    fps = {r.getrandbits(64) for _ in range(40)}
    for x in list(fps):
        for _ in range(4):
            x ^= sum(1 << b for b in r.sample(range(64), r.randrange(1, 5)))
            fps.add(x)
    fps = sorted(fps)
    signed = [x - (1 << 64) if x >> 63 else x for x in fps]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()
    place = {x: i for i, x in enumerate(signed)}
    want = [(a, b) for a in range(len(fps)) for b in range(a) if (fps[a] ^ fps[b]).bit_count() <= 3]
    assert smallest_reachable(signed, [(place[x.a], place[x.b]) for x in links]) == smallest_reachable(signed, want)


def test_one_document_of_each_group_stays(spark):
    docs = with_clashing_columns(spark, odd_documents())
    kept = simhash.keep_one_per_group(docs)
    groups = {c for _, _, c in simhash_by_hand(odd_documents())}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == groups


def made_up_vectors() -> list[tuple]:
    r = np.random.default_rng(3)
    rows, centres = [], r.normal(size=(12, 16))
    for i in range(600):
        v = centres[i % 12] + r.normal(size=16) * (0.05 + 0.3 * r.random())
        rows.append((i, (v * r.uniform(0.1, 9)).tolist(), i % 12 % 3 if i % 50 else None))
    nan = float("nan")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [nan] * 16, [float("inf")] + [1.0] * 15, [1.0] * 5, [1.0] * 5]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [rows[1], rows[1], (2000, rows[1][1], rows[1][2])]


@pytest.mark.parametrize("tile", [1500, 20])
def test_vector_links(spark, monkeypatch, tmp_path, tile):
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    rows = made_up_vectors()
    units = []
    for _, v, label in rows:
        good = v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
        units.append(np.array(v) / np.linalg.norm(v) if good else None)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if units[a] is not None and units[b] is not None and rows[a][2] == rows[b][2] and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.93]
    n = Counter(x for pair in links for x in pair)
    roots = smallest_reachable([r[0] for r in rows], links)
    want = Counter((r[0], n[i], roots[i], r[0] == roots[i]) for i, r in enumerate(rows))
    folder = folder_of(spark, rows, tmp_path, "vec_id long, embedding array<double>, label int", "embeddings")
    assert Counter(map(tuple, vector_dedup.embedding_links(spark, folder).collect())) == want


def test_single_precision_vectors_are_not_widened(spark):
    single = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<float>, label int")
    links = vector_dedup.near_duplicate_vectors(single)
    assert "array<double>" not in links._jdf.queryExecution().analyzed().toString()
    double = single.selectExpr("vec_id", "cast(embedding AS array<double>) AS embedding", "label")
    assert Counter(map(tuple, links.collect())) == Counter(map(tuple, vector_dedup.near_duplicate_vectors(double).collect()))


def test_scores_of_single_words(spark, odd_folder):
    rows = odd_documents()
    tokens = [[*"".join(c.lower() if c.isascii() else c for c in t or "").encode().split(), b""] for _, t in rows]
    held_out = [zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2 for i, _ in rows]
    c = Counter(w for words, out in zip(tokens, held_out) if not out for w in words)
    total = sum(c.values())
    want = sorted(
        (str(i), out, len(ws), sum(c[w] > 0 for w in ws), total, round(sum(math.log10((c[w] + 1) / (total + len(c) + 1)) for w in ws), 4))
        for (i, _), out, ws in zip(rows, held_out, tokens)
    )
    got = language_model.document_scores(spark, odd_folder).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def score_by_hand(text: bytes, contexts: dict) -> float:
    """Partial matching byte by byte, from counts of what follows each context."""
    out = 0.0
    for i in range(5, len(text)):
        ruled_out: set = set()
        for k in range(5, -1, -1):
            left = {x: n for x, n in contexts.get(text[i - k : i], {}).items() if x not in ruled_out}
            total = sum(left.values()) + len(left)
            if text[i] in left:
                out += math.log10(left[text[i]] / total)
                break
            if left:
                out += math.log10(len(left) / total)
                ruled_out |= set(left)
        else:
            out -= math.log10(256 - len(ruled_out))
    return out


def test_scores_run_across_words(spark, odd_folder):
    rows = [(i, b"\0\0\0\0 " + b" ".join([*(t or "").encode().lower().split(), b""]) + b"\0") for i, t in odd_documents()]
    contexts: dict = defaultdict(Counter)
    for i, text in rows:
        if zlib.crc32(b"" if i is None else str(i).encode()) % 7 != 2:
            for at in range(5, len(text)):
                for k in range(6):
                    contexts[text[at - k : at]][text[at]] += 1
    want = sorted((str(i), round(score_by_hand(text, contexts), 4)) for i, text in rows)
    got = language_model.document_scores(spark, odd_folder).collect()
    assert [i for i, _ in want] == sorted(str(r.doc_id) for r in got)
    assert [x for _, x in sorted((str(r.doc_id), r.score) for r in got)] == pytest.approx([x for _, x in want], abs=1e-3)


def test_shuffled_words_score_lower(spark):
    text = "the river ran past the old mill and the road went on to the market by the green door of the house "
    words = (text * 3).split()
    random.Random(4).shuffle(words)
    docs = spark.createDataFrame([*((i, text * 3) for i in range(20)), (100, " ".join(words))], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_documents(docs).collect()}
    assert score[100] < 2 * score[0]


def test_packed_numbers():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2_000_000, 2_097_152, 300_000_000, 5, 0])
    assert language_model.unpacked(np.frombuffer(language_model.packed(numbers), np.uint8)).tolist() == numbers.tolist()
    assert language_model.unpacked(np.zeros(0, np.uint8)).tolist() == [] and language_model.packed(numbers[:0]) == b""


def test_chances_of_the_next_byte_add_up_to_one():
    words = [b"river", b"stone", b"store", b"rivers", language_model.END]
    paths, counts = language_model._counted(language_model.Speller(words), [np.arange(5), np.array([1, 3, 4])], np.zeros(2, bool))
    pairs = np.zeros((256, 256))
    np.add.at(pairs, (paths >> 40, paths & 255), counts)
    for context in (b"\0\0\0\0 ", b"r riv", b"e sto", b"vwxyz", b"xyz s"):
        asked = int.from_bytes(context[::-1]) * 256 + np.arange(256)
        both = language_model._summed([paths, asked], [counts, np.zeros(256)])
        chances = dict(zip(both[0].tolist(), language_model.log_chances(*both, pairs)))
        assert sum(10 ** chances[x] for x in asked.tolist()) == pytest.approx(1)


def test_classifier_agrees_with_labels(spark, data_root):
    """The labels are never seen in training, so all of them are held out."""
    got = quality_classifier.document_classes(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality").where("quality is not null")
    rows = got.select("doc_id", "kept").join(labels.distinct(), "doc_id")
    agree = rows.selectExpr("avg(cast(kept = (quality = 1) as double))").first()[0]
    assert agree >= 0.9, agree


def test_empty_tables(spark, empty_folder, tmp_path):
    for query in (repeated_passages.document_repeats, packing.document_packing, simhash.document_fingerprints, language_model.document_scores, quality_classifier.document_classes, corpus_pipeline.run):
        assert query(spark, empty_folder).count() == 0
    vectors = folder_of(spark, [], tmp_path, "vec_id long, embedding array<double>, label int", "embeddings")
    assert vector_dedup.embedding_links(spark, vectors).count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_folder)
        assert out.columns == docs.columns and out.count() <= docs.count()
        docs = out
    assert {r.doc_id for r in corpus_pipeline.run(spark, odd_folder).collect()} == {r.doc_id for r in docs.collect()}
