"""Operators that judge each text by itself, against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from samples import folder_of, odd_documents, prose, with_clashing_columns

from kelvin.llm import personal_data, piece_encoding, quality_rules, secrets
from kelvin.llm.boosting import fit_trees, predict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_encoding_equals_the_library(spark, odd_folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = Counter()
    for i, text in odd_documents():
        ids = library.encode(text or "")
        want[i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))] += 1
    assert rows_of(piece_encoding.document_pieces(spark, odd_folder)) == want


def test_encoding_of_random_characters():
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model, r = piece_encoding.PieceModel(piece_encoding.read_model()), random.Random(3)
    for _ in range(3000):
        text = "".join(r.choice("aeinrst  \n.,ABC01é字🙂▁\t") for _ in range(r.randrange(40)))
        ids = library.encode(text)
        assert model.encode(text).tolist() == ids
        assert model.decode(ids) == library.decode(ids)


def secrets_by_pattern(text: str) -> list[tuple]:
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    out = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def made_up_secrets() -> list[tuple]:
    """Credentials made up for the test, among emoji, ties and near misses."""
    r = random.Random(5)
    token = lambda n, letters: "".join(r.choice(letters) for _ in range(n))
    texts = [
        "🙂 password = 'hunter22' API_KEY:abcdef token=abc SECRET=\"a.b-c_d\" apikey==xyz123",
        f"AKIA{token(16, 'ABCDEF0123')} AKIAAKIA AKIA{token(15, 'XYZ')}",
        f"{token(24, '0123456789abcdef')} {token(23, '0123456789abcdef')} password=password=secret:abcdefg",
        f"é {token(48, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789')} tail",
        "toKen=abcdefgh ſecret=abcdefgh",
    ]
    return [(100 + i, t) for i, t in enumerate(texts)]


def test_secrets_of_known_formats(spark, tmp_path):
    docs = odd_documents() + made_up_secrets()
    got = secrets.document_secrets(spark, folder_of(spark, docs, tmp_path)).collect()
    want = Counter()
    for i, text in docs:
        s = secrets_by_pattern(text or "")
        n = Counter(kind for _, kind, _ in s)
        want[i, n[0], n[1], n[2], sha(",".join(f"{secrets.KINDS[k]}:{a}:{z}" for a, k, z in s))] += 1
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got) == want
    assert next(r for r in got if r.doc_id == 103).n_random == 1
    assert sum(r.n_random for r in got if r.doc_id is not None and 20 <= r.doc_id < 40) == 0


def test_random_keys_of_every_alphabet_are_found(spark):
    """Keys made up for the test, alone and among 19 long ordinary words."""
    r = random.Random(8)
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = " ".join(w * 2 for w in ("internationalen", "straightforward", "environnementaux") * 6) + " responsabilidadesresponsabilidades"
    rows = []
    for name, letters in {"hex": digits + "ABCDEF", "capitals": digits + upper, "small": digits + lower, "mixed": lower + upper}.items():
        for n in (32, 40, 64):
            for _ in range(40):
                key = "".join(r.choice(letters) for _ in range(n))
                rows += [(name, n, False, f"see {key} here"), (name, n, True, f"see {key} here {words}")]
    df = spark.createDataFrame(rows, "name string, n int, long boolean, text string")
    found = Counter()
    for x in df.select("name", "n", "long", secrets.random_tokens(df.text).alias("s")).collect():
        found[x.name, x.n, x.long] += any(s.start == 4 and s.end == 4 + x.n for s in x.s)
    assert all(k >= 34 for (_, _, long), k in found.items() if not long), found
    assert all(k >= 36 for (_, n, long), k in found.items() if n == 64), found
    assert not df.sparkSession.createDataFrame([(words,)], "text string").select(secrets.random_tokens(F.col("text")).alias("s")).first().s


def test_related_neighbours_are_not_random(spark):
    rising = "".join("abcdefghijklmnopqrstuvwxyz0123456789"[i * 36 // 40] for i in range(40))
    df = spark.createDataFrame([(rising,)], "text string")
    assert df.select(secrets._serial_z(F.transform(F.split("text", ""), lambda c: F.ascii(c))).alias("z")).first().z > 3
    assert not df.select(secrets.random_tokens(df.text).alias("s")).first().s


def test_redaction_leaves_no_secret(spark):
    df = spark.createDataFrame(made_up_secrets()[:1], "doc_id long, text string")
    text = df.select(secrets.redact(df.text, secrets.secret_spans(df.text))).first()[0]
    assert "hunter22" not in text and "a.b-c_d" not in text and text.startswith("🙂 [secret]' [secret] token=abc ")


def quality_by_hand(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures(spark, odd_folder):
    got = quality_rules.document_quality(spark, odd_folder).collect()
    want = Counter((i, *quality_by_hand(t or "")) for i, t in odd_documents())
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_keeps_prose_and_rejects_noise(spark):
    prose_text = ("The road to the market is long, and in the morning it was empty. A man of the village went for water that day. " 
                  "He saw the river and the old mill, which is known for its green door, and he sat down to rest in the sun. "
                  "Later the wind rose, so he took his coat and a piece of bread and went on to the house of a friend. ")
    r = random.Random(1)
    noise = " ".join("".join(r.choice("#*$%&|<>ABCXYZ0189") for _ in range(7)) for _ in range(300))
    letters = " ".join("".join(r.choice("qwxzkjv") for _ in range(5)) for _ in range(300))
    df = spark.createDataFrame([(1, prose_text + prose(3, 20)), (2, noise), (3, letters)], "doc_id long, text string")
    assert {r.row.doc_id: r.kept for r in quality_rules.quality(df).collect()} == {1: True, 2: False, 3: False}


def test_quality_rejects_short_and_nearly_clean_noise(spark):
    """Menus and symbol junk made up for the test, with a common word here and there."""
    r = random.Random(6)
    name = lambda: "".join(r.choice("aeiourstlnm") for _ in range(r.randrange(4, 9)))
    menu = lambda n: " | ".join(name().title() for _ in range(n // 2)) + " the"
    junk = lambda n: " ".join(name() + r.choice(["#", "$$", "%", "&*"]) for _ in range(n)) + " of the"
    df = spark.createDataFrame([(i, f(n)) for i, (f, n) in enumerate((f, n) for f in (menu, junk) for n in (60, 80, 150, 600))], "doc_id long, text string")
    got = quality_rules.quality(df).collect()
    assert not any(x.kept or x.base_failed for x in got if x.n_words >= 50), got


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def personal_by_pattern(text: str) -> list[tuple]:
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        out += [(m.start(), 2, m.end())] if 14 <= len(digits) <= 19 and luhn(digits) else []
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(out)


def test_personal_data_of_strict_formats():
    r = random.Random(2)
    for letters in ("ab1.@-% ", "0129.. ", "0123456789 -", "+0123456789 ().-", "a@.1é+5 "):
        for _ in range(4000):
            text = "".join(r.choice(letters) for _ in range(r.randrange(45)))
            assert personal_data.strict_spans(text) == personal_by_pattern(text), text


def test_personal_data_of_documents(spark, tmp_path):
    """Addresses and numbers are made up for the test."""
    r = random.Random(9)
    number = lambda: f"+{r.randrange(1, 99)} {r.randrange(100, 999)} {r.randrange(1000, 9999)} {r.randrange(100, 999)}"
    docs = odd_documents() + [(1000 + i, f"{prose(i, 20)} call {number()} or write to user{i}@mail{i}.example or 10.0.{i % 256}.7 {prose(i + 1, 20)}") for i in range(200)]
    got = personal_data.document_personal_data(spark, folder_of(spark, docs, tmp_path)).collect()
    want = Counter()
    for i, text in docs:
        s = personal_by_pattern(text or "")
        n = Counter(k for _, k, _ in s)
        want[i, n[0], n[1], n[2], n[3], sha(",".join(f"{personal_data.KINDS[k]}:{a}:{z}" for a, k, z in s))] += 1
    assert Counter((x.doc_id, x.n_email, x.n_ip, x.n_card, x.n_phone, x.base_sha256) for x in got) == want


def test_personal_data_in_other_spellings(spark):
    """Addresses and numbers are made up for the test."""
    r = random.Random(3)
    number = lambda: f"{r.randrange(100, 999)} {r.randrange(1000, 9999)} {r.randrange(100, 999)}"
    known = [(i, f"{prose(i, 20)} call +{r.randrange(10, 99)} {number()} or write to user{i}@mail{i}.example today") for i in range(200)]
    other = [(1000 + i, f"{prose(i, 20)} call {number()} or write to user{i} (at) mail{i}.example today") for i in range(200)]
    noise = [(2000 + i, f"{prose(i, 20)} file {r.randbytes(20).hex()}a12345678901b today") for i in range(200)]
    got = personal_data.personal_spans(spark.createDataFrame(known + other + noise, "doc_id long, text string")).collect()
    found = Counter((x.doc_id // 1000, s.rank) for x in got for s in x.spans)
    assert found[1, 4] >= 320 and found[2, 4] <= 10, found


def test_personal_data_is_judged_by_all_documents(spark):
    """Numbers and the only address are made up for the test."""
    r = random.Random(5)
    digits = lambda n: "".join(r.choice("123456789") for _ in range(n))
    number = lambda: " ".join(digits(r.randrange(2, 5)) for _ in range(3))
    texts = [f"call {'+4' * (i % 3 > 0)}{number()}{r.choice(['.', ' now', 'x', ', 12'])}" for i in range(4000)]
    texts[2584] = "write to user@mail.example"
    trees, thresholds = personal_data.fit_judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    strict = np.array([x for text in texts for x, known in personal_data.lessons(text) if known], float)
    for kind in (0, 1):
        scores = predict(trees, strict[strict[:, personal_data.ADDRESS] == kind])
        assert thresholds[kind] == pytest.approx(np.quantile(scores, 0.1), abs=1e-9)


def test_trees_do_not_depend_on_the_order_of_examples(spark):
    r = random.Random(8)
    rows = [([float(a), float(b)], 10, r.randrange(3) + 7 * (a > 4) * (b < 6)) for a in range(9) for b in range(9)]
    examples = lambda some: spark.createDataFrame(some, "x array<double>, total long, yes long").repartition(5)
    trees = fit_trees(examples(rows), rounds=3)
    assert trees == fit_trees(examples(rows[::-1]), rounds=3, rows_per_task=20)
    assert trees[1][:2] == (0, 4.0) and trees[1][3][:2] == (1, 5.0)


def test_empty_tables(spark, empty_folder):
    for query in (piece_encoding.document_pieces, secrets.document_secrets, quality_rules.document_quality, personal_data.document_personal_data):
        assert query(spark, empty_folder).count() == 0


def test_clashing_columns_stay(spark):
    docs = with_clashing_columns(spark, odd_documents())
    assert quality_rules.quality(docs).select("row.*").columns == docs.columns
    assert piece_encoding.encode_documents(docs, piece_encoding.read_model()).count() == docs.count()
    assert personal_data.personal_spans(docs).count() == docs.count()
