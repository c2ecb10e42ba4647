"""Documents made up for the tests: odd ones, copies, and texts of random words."""

import random

WORDS = "the of and to a in is that for it data river stone größer être niño 数据 wind lamp road seven green paper house market".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", ".", str(r.randrange(99))]) for _ in range(n))


def odd_documents() -> list[tuple]:
    """(doc_id, text) with nulls, empty and very long texts, and repeated rows."""
    shared = prose(1, 200)
    texts = [
        None, "", " ", "\n\t ", "a", "two words", "a" * 1500, "ab" * 900, "é" * 700, "  \x1c x \x00 y",
        shared, shared, prose(2, 30) + shared + prose(3, 30), shared[:399], shared[5:410], shared.upper(),
        "one line\none line\n\none line", prose(4, 30_000), prose(5, 800) + " " + prose(5, 800), "🙂👩‍👩‍👧 ﬁ Ǆ İ ß ﻿" * 30,
        *(prose(i, 150) for i in range(10, 30)),
    ]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[12], rows[12], (None, "no id"), (None, None), (None, "no id"), (-3, prose(12, 150))]


def folder_of(spark, rows: list[tuple], path, schema: str = "doc_id long, text string", name: str = "documents") -> str:
    """A data folder with the rows as one table, over several files."""
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def with_clashing_columns(spark, rows: list[tuple]):
    """The rows with more columns, named like ones that operators may use."""
    names = "row spans text_hash m part n words fp label id a.b component first last removed".split()
    return spark.createDataFrame([(i, t, *([7] * len(names))) for i, t in rows], "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in names))
