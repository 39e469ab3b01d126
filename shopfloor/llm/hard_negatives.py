"""Hard-negative mining over rotated one-bit codes.

A vector is rotated at random and stored as the signs of its dimensions, together
with its alignment: the length of its projection on the code.  What the code
leaves over is rotated and coded again, a few times.  The product of a query with a
code is a popcount over the bits of the query's rounded components, so a score is
estimated by popcounts alone.  By Cauchy-Schwarz the error is at most the length of
the query times that of the last residual, which gives each score an interval that
surely holds it.  Only vectors whose interval reaches into the answer are scored,
in integers.

Anchors and vectors are dealt into blocks, and every block of anchors meets every
block of vectors in a task of its own.  The best of all blocks are merged.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import stored

#: How often the residual is coded again.
LEVELS = 5
#: Bits of a query's rounded components.
PLANES = 7
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 50_000, 5_000


@lru_cache(maxsize=2 * LEVELS)
def rotation(size: int, level: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(level).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


class Codes:
    """One-bit codes of integer vectors, with interval estimates of their scores."""

    def __init__(self, vectors: np.ndarray, levels: int = LEVELS):
        self.size = vectors.shape[1]
        self.signs, self.counts, self.alignment = [], [], []
        rest = vectors
        for level in range(levels):
            rest = rest @ rotation(self.size, level)
            positive = rest >= 0
            # The length of the projection on the code's direction.
            length = np.abs(rest).sum(axis=1) / np.sqrt(self.size)
            rest = rest - np.where(positive, 1, -1) * (length / np.sqrt(self.size))[:, None]
            self.signs.append(_packed(positive))
            self.counts.append(positive.sum(axis=1))
            self.alignment.append(length)
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.residual = np.sqrt((rest**2).sum(axis=1))

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each vector can have with ``query``."""
        size = np.sqrt((query.astype(float) ** 2).sum())
        score = np.zeros(len(self.length))
        error = size * self.residual + 1e-9 * size * self.length + 1e-6  # the latter two for rounding
        for level, (signs, count, alignment) in enumerate(zip(self.signs, self.counts, self.alignment)):
            query = query @ rotation(self.size, level)
            low = query.min()
            step = (query.max() - low) / (2**PLANES - 1) or 1.0
            whole = np.rint((query - low) / step).astype(np.int64)
            rounded = low + step * whole
            planes = _packed((whole[None, :] >> np.arange(PLANES)[:, None] & 1).astype(bool))
            positive = sum(np.bitwise_count(signs & plane).sum(axis=1, dtype=np.int64) << i for i, plane in enumerate(planes))
            # The components under positive signs, less those under the others.
            score += alignment / np.sqrt(self.size) * (2 * (low * count + step * positive) - rounded.sum())
            error += alignment * np.sqrt(((query - rounded) ** 2).sum())
        return score - error, score + error


def best_scores(codes: Codes, vectors: np.ndarray, ids: np.ndarray, bounds, query: np.ndarray, allowed: np.ndarray, k: int, least: float, most: float):
    """Places and scores of the ``k`` best ``allowed`` vectors with a score from ``least`` to ``most``; ties by id."""
    low, high = bounds
    open_ = np.flatnonzero(allowed & (high >= least) & (low <= most))
    # Scores of at least this are certain for k vectors.
    sure = low[open_][high[open_] <= most]
    if len(sure) > k:
        open_ = open_[high[open_] >= np.partition(sure, len(sure) - k)[len(sure) - k]]
    score = vectors[open_] @ query
    fits = (score >= least) & (score <= most)
    open_, score = open_[fits], score[fits]
    order = np.lexsort((ids[open_], -score))[:k]
    return open_[order], score[order]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size)


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    value = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float(1 << 25)))
    return F.when(usable, F.transform(value, lambda x: F.floor(x)))


def _met(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, meet, schema: str) -> DataFrame:
    """All results of ``meet`` for a block of rows and a block of anchors."""
    n, m = max(1, -(-n_rows // ROWS_PER_BLOCK)), max(1, -(-n_anchors // ANCHORS_PER_BLOCK))
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    left = rows.withColumn("r", F.pmod(F.xxhash64("id"), F.lit(n))).withColumn("q", every(m))
    right = anchors.withColumn("q", F.pmod(F.xxhash64("anchor"), F.lit(m))).withColumn("r", every(n))
    left, right = (t.withColumns({"r": F.col("r").cast("int"), "q": F.col("q").cast("int")}) for t in (left, right))
    return left.groupBy("r", "q").cogroup(right.groupBy("r", "q")).applyInArrow(meet, schema)


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The hardest negatives of each anchor, for each of its best positives.

    ``anchor`` says which rows are anchors.  Components become ``floor(scale * x)``,
    and a score is the integer product of two vectors; higher scores come first, and
    ties go to the smaller id.  The positives of an anchor are its ``positives`` best
    other rows of its label.  For each, the ``negatives`` best rows of other labels
    are returned whose score is ``lowest`` to ``highest`` percent of the positive's:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.  Fewer come back where there are no more.

    Rows take no part if their id, label or vector is null, or a component is null,
    not finite, or beyond 2**25 after scaling.  Shorter vectors are filled up with
    zeros.  A row that repeats an id is another row, but no partner of its double.
    """
    whole = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole_components(F.col(vector_col), scale).alias("vector"), anchor.alias("asks")
    )
    whole = stored(whole.where("id is not null and label is not null and vector is not null").withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    n_rows, n_anchors, size = whole.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    size = max(size or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    all_ = whole.select("id", "label", filled.alias("vector"))
    asked = whole.where("asks").select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), filled.alias("query"))

    def closest(some: pa.Table, ask: pa.Table) -> pa.Table:
        found = {"anchor": [], "positive_id": [], "positive_score": []}
        if len(some) and len(ask):
            vectors, ids, labels = _matrix(some["vector"], size), some["id"].to_numpy(), np.asarray(some["label"].to_pylist())
            codes = Codes(vectors)
            for row, own, label, query in zip(ask["anchor"].to_pylist(), ask["anchor_id"].to_pylist(), ask["anchor_label"].to_pylist(), _matrix(ask["query"], size)):
                places, scores = best_scores(codes, vectors, ids, codes.intervals(query), query, (labels == label) & (ids != own), positives, -np.inf, np.inf)
                found["anchor"] += [row] * len(places)
                found["positive_id"] += ids[places].tolist()
                found["positive_score"] += scores.tolist()
        return pa.table(found, pa.schema({c: pa.int64() for c in found}))

    near = _met(all_, asked, n_rows, n_anchors, closest, "anchor long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    paired = stored(asked.join(near, "anchor"), "positives")

    def below(some: pa.Table, ask: pa.Table) -> pa.Table:
        found = {"anchor": [], "place": [], "negative_id": [], "negative_score": []}
        if len(some) and len(ask):
            vectors, ids, labels = _matrix(some["vector"], size), some["id"].to_numpy(), np.asarray(some["label"].to_pylist())
            codes = Codes(vectors)
            columns = (ask[c].to_pylist() for c in ("anchor", "anchor_id", "anchor_label", "positives"))
            for row, own, label, known, query in zip(*columns, _matrix(ask["query"], size)):
                bounds, others = codes.intervals(query), (labels != label) & (ids != own)
                for p in known:
                    least, most = -(-lowest * p["positive_score"] // 100), highest * p["positive_score"] // 100
                    places, scores = best_scores(codes, vectors, ids, bounds, query, others, negatives, least, most)
                    found["anchor"] += [row] * len(places)
                    found["place"] += [p["place"]] * len(places)
                    found["negative_id"] += ids[places].tolist()
                    found["negative_score"] += scores.tolist()
        return pa.table(found, pa.schema({c: pa.int64() for c in found}))

    hard = _met(all_, paired, n_rows, n_anchors, below, "anchor long, place long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    pairs = paired.select("anchor", "anchor_id", F.explode("positives").alias("p")).select("anchor", "anchor_id", F.col("p.place").cast("long").alias("place"), "p.positive_id", "p.positive_score")
    return hard.join(pairs, ["anchor", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
