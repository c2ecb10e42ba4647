"""Row selection on derived flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, flag: Column | str) -> DataFrame:
    """Rows of ``df`` where ``flag`` is true.

    Classification flags here are derived through several layers of
    expressions over parsed JSON.  A plain ``filter`` on such a flag is
    pushed down through the projections that compute it, and the optimizer
    then substitutes the flag's whole derivation into the predicate, copying
    shared sub-expressions once per reference (and re-running the Python
    framing step).  Emitting each kept row through a one-element array keeps
    the derivation computed once, in its own projection, and stays inside
    whole-stage code generation.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    packed = F.when(flag, F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return df.select(F.inline(packed))
