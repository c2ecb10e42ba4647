"""Licence names against a plain search; licence texts in many surroundings."""

import random
import re

import pytest
from samples import folder_of, odd_documents, prose, with_clashing_columns

from kelvin.llm import licenses
from kelvin.llm.license_texts import NAMES, TEMPLATES


def named_by_hand(text: str) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted((i, label) for label, name in NAMES for i in range(len(words)) if words[i : i + len(name.split())] == name.split())


def test_names(spark, tmp_path):
    rows = odd_documents() + [
        (900, "MIT License, mit\nlicense; the (MIT) LICENSE. mit licenses"),
        (901, "GNU General\x00Public_License and Apache--License, apache license2 émit license"),
        (902, "mit license " * 3000),
    ]
    got = licenses.document_licenses(spark, folder_of(spark, rows, tmp_path)).collect()
    want = []
    for i, t in rows:
        n, places = named_by_hand(t or "")
        at = [k for k, _ in places] or [None]
        want.append((i, n, len(places), at[0], at[-1], ",".join(sorted({label for _, label in places}))))
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, want))
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


@pytest.fixture(scope="module")
def surrounded(spark):
    """Licence texts amid prose: whole, with words changed, cut down, and shuffled."""
    r, rows, kinds = random.Random(2), [], []
    for label, text, phrases in TEMPLATES:
        words = text.split()
        fixed = {w for p in phrases for w in p.split()}
        plain = [w.lower().strip('.,;:()"') for w in words]
        edited = [w if p in fixed or "-" in w or "/" in w or i % 12 else "Example" for i, (w, p) in enumerate(zip(words, plain))]
        shuffled = r.sample(words, len(words))
        for kind, part in (("whole", words), ("edited", edited), ("shuffled", shuffled)):
            rows.append((len(rows), " ".join([prose(len(rows), 300), *part, prose(len(rows) + 500, 200)])))
            kinds.append((kind, label, len(words)))
    both = " ".join(prose(i, 50) + " " + text for i, (_, text, _) in enumerate(TEMPLATES))
    rows.append((len(rows), both))
    rows += [(1000 + i, prose(i, 100) + " the work is free for any person and any use without charge") for i in range(60)]
    got = {x.doc_id: {g.label: g.share for g in x.granted} for x in licenses.license_scan(with_clashing_columns(spark, rows)).collect()}
    return kinds, got


def test_texts_are_found_where_their_words_are_in_place(surrounded):
    kinds, got = surrounded
    for i, (kind, label, size) in enumerate(kinds):
        if kind == "whole":
            assert got[i][label] == pytest.approx(1), (kind, label)
        if kind == "edited":
            assert label in got[i], (kind, label)
        if kind == "shuffled" and size > 20:
            assert not got[i], (kind, label)


def test_one_document_may_hold_all_licences(surrounded):
    kinds, got = surrounded
    assert set(got[len(kinds)]) == {label for label, _, _ in TEMPLATES}


def test_other_texts_are_under_none(surrounded):
    assert not any(found for i, found in surrounded[1].items() if i >= 1000)


def test_no_documents(spark, tmp_path):
    assert licenses.document_licenses(spark, folder_of(spark, [], tmp_path)).count() == 0
