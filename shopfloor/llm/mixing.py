"""Mix sources to target weights by cube-method balanced sampling.

Each source gets a target number of words.  A document's expected copies are its
source's target over the source's size: the whole part is taken for certain, and
the rest is an inclusion probability.  The cube method moves the probabilities
of a block of documents through the null space of two constraints, so that the
number of documents and of words stay as expected while one document after the
other becomes in or out.  Up to two documents per block stay open.  They go into
new blocks until one block per source is left, whose last documents land on the
side that brings the source's words nearest to their target.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import stored

#: Documents that one task balances at a time.
BLOCK = 5000
_NEAR = 1e-9


def targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` (``source``, ``weight``, ``total``) with ``target``, in words.

    Targets share out all words by weight.  None exceeds ``most`` times its source's
    total; the excess goes to the others by weight, until none is above.
    """
    capped = F.lit(False)
    everything = sources.agg(F.sum("total")).first()[0] or 0
    count = -1
    while True:
        full, full_count, free = sources.agg(
            F.coalesce(F.sum(F.when(capped, F.col("total"))), F.lit(0)), F.count_if(capped), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        unit = (everything - most * full) / free if free else 0.0
        if full_count == count:
            return sources.withColumn("target", F.when(capped, F.col("total") * most).otherwise(F.col("weight") * unit))
        # A cap once reached stays: the others' share of a word only grows.
        count, capped = full_count, F.col("weight") * unit >= F.col("total") * most


def balance(p: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Round probabilities to 0 or 1, all but two, and keep their sum and the expected total size."""
    p = p.tolist()
    size = size.tolist()
    open_: list[int] = []
    for i in range(len(p)):
        if _NEAR < p[i] < 1 - _NEAR:
            open_.append(i)
        while len(open_) == 3:
            a, b, c = open_
            u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(u):
                u = (1, -1, 0)
            up = min((1 - p[k]) / x if x > 0 else p[k] / -x for k, x in zip(open_, u) if x)
            down = min(p[k] / x if x > 0 else (1 - p[k]) / -x for k, x in zip(open_, u) if x)
            step = up if draw.random() * (up + down) < down else -down
            for k, x in zip(open_, u):
                p[k] += step * x
            open_ = [k for k in open_ if _NEAR < p[k] < 1 - _NEAR]
    return np.array([round(x) if not _NEAR < x < 1 - _NEAR else x for x in p], float)


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last open probabilities so that the words taken come nearest to those expected."""
    at = np.flatnonzero((p > 0) & (p < 1))
    owed = float(p[at] @ size[at])
    best = min(product((0, 1), repeat=len(at)), key=lambda x: abs(float(np.dot(x, size[at])) - owed))
    p = p.copy()
    p[at] = best
    return p


def chosen(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Decide each unit (``source``, ``unit``, ``p``, ``size``): (``unit``, ``taken`` 0 or 1)."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["unit", "size"])
        size = rows["size"].to_numpy(float)
        p = balance(rows.p.to_numpy(), size, np.random.default_rng(abs(int(rows.unit.iloc[0]))))
        if rows.blocks.iloc[0] == 1:
            p = land(p, size)
        return rows.assign(p=p)[["source", "unit", "p", "size"]]

    decided, left, level = [], units, 0
    while True:
        counts = left.groupBy("source").agg(F.ceil(F.count("*") / block).alias("blocks"))
        dealt = stored(
            left.join(counts, left.source.eqNullSafe(counts.source)).select(left["*"], "blocks")
            .withColumn("block", F.pmod(F.xxhash64("unit", F.lit(level)), "blocks")),
            "blocks",
        )
        step = stored(
            dealt.groupBy("source", "block").applyInPandas(settle, "source string, unit long, p double, size long"), "balanced"
        )
        decided.append(step.where("p = 0 or p = 1").select("unit", F.col("p").cast("int").alias("taken")))
        left = stored(step.where("p > 0 and p < 1"), "open")
        level += 1
        if left.isEmpty():
            break
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3, block: int = BLOCK) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    ``size`` counts the words between ASCII white space; ``weights`` has a
    ``weight`` for each ``source``, null included.  No document is taken more than
    ``most`` times, and the same input always gives the same mix.

    Null and empty texts have size 0.  Rows that share id, text and source are
    taken alike.  Sources without words get the target 0 and no copies.  Input
    columns with the names of new ones are replaced.
    """
    rows = docs.withColumns(
        {"_unit": F.xxhash64(id_col, text_col, source_col), "_source": F.col(source_col), "size": F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")}
    )
    units = stored(rows.groupBy("_source", "_unit").agg(F.sum("size").alias("size")).select(F.col("_source").alias("source"), F.col("_unit").alias("unit"), "size"), "units")
    totals = units.groupBy("source").agg(F.sum("size").alias("total"))
    named = weights.select(F.col("source").alias("_s"), "weight")
    goals = stored(targets(totals.join(named, totals.source.eqNullSafe(named["_s"])).select("source", "weight", "total"), most), "targets")

    rate = F.when(F.col("total") > 0, F.least(F.col("target") / F.col("total"), F.lit(float(most)))).otherwise(0.0)
    goal = goals.select(F.col("source").alias("_s"), "total", "target", F.floor(rate + _NEAR).alias("whole"), F.greatest(rate - F.floor(rate + _NEAR), F.lit(0.0)).alias("p"))
    open_ = units.join(goal, units.source.eqNullSafe(goal["_s"])).select("source", "unit", "p", "size")
    extra = stored(chosen(open_.where(f"p > {_NEAR}"), block), "chosen").select(F.col("unit").alias("_unit"), "taken")

    goal = goal.select("_s", F.col("total").alias("source_size"), "target", "whole")
    out = rows.drop("source_size", "target", "copies", "whole", "taken").join(extra, "_unit", "left").join(goal, F.col("_source").eqNullSafe(F.col("_s")))
    return out.withColumn("copies", (F.col("whole") + F.coalesce("taken", F.lit(0))).cast("long")).drop("_unit", "_source", "_s", "whole", "taken")
