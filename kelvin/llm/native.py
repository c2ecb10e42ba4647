"""Column helpers that keep text work inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however
    often ``body`` uses it, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Sum of an array of integers as a long; 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def totals_before(lengths: Column) -> Column:
    """For each element of an array of integers, the sum of those before it.

    Sums whole blocks of about the square root of the size first, so that even
    100,000 elements stay cheap.
    """

    def sums(a: Column, step: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(a) / step).cast("int")), lambda b: total(F.slice(a, F.lit(1), b * step)))
        return let(
            blocks,
            lambda base: F.transform(
                a, lambda _, i: base[F.floor(i / step).cast("int")] + total(F.slice(a, i - i % step + 1, i % step))
            ),
        )

    return F.when(F.size(lengths) > 0, let(lengths, lambda a: let(F.ceil(F.sqrt(F.size(a))).cast("int"), lambda s: sums(a, s)))).otherwise(
        F.array().cast("array<bigint>")
    )


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost, non-overlapping matches of a pattern that never matches the
    empty string: an array of (start, end, value), in code points with the end
    exclusive; ``value`` is the text of ``group``."""
    p = F.lit(pattern)
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def locate(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        values = F.regexp_extract_all(text, p, F.lit(group)) if group else found
        sizes = F.transform(found, lambda m: F.length(m))
        steps = let(gaps, lambda g: F.transform(sizes, lambda n, i: F.length(g[i]) + n))
        ends = let(sizes, lambda n: let(steps, lambda s: F.transform(totals_before(s), lambda t, i: F.struct((t + s[i] - n[i]).alias("start"), (t + s[i]).alias("end")))))
        return F.transform(
            F.arrays_zip(ends.alias("at"), values.alias("value")),
            lambda x: F.struct(x["at"]["start"].alias("start"), x["at"]["end"].alias("end"), x["value"].alias("value")),
        )

    return let(F.regexp_extract_all(text, p, F.lit(0)), lambda m: F.when(F.size(m) > 0, locate(m)).otherwise(none))
