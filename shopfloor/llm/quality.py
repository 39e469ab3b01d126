"""Quality classifier with hierarchical empirical Bayes.

A logistic regression on features of the text gives each document's own
evidence.  Hosts and the paths below them get posteriors of their share of good
documents: a path is drawn towards its host and a host towards the whole corpus,
the more the fewer documents it has.  The strength of the pull is estimated from
how much the groups differ.  A document's score combines its own log-odds with
the shift of its path from the corpus.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shopfloor.session import stored

N_FEATURES = 8


def features(text: str) -> list[float]:
    """What tells prose from junk: length, repetition, capitals, symbols and separators."""
    words = text.split()
    counts = Counter(words)
    n, kinds = max(1, len(words)), max(1, len(counts))
    lines = text.split("\n")
    return [
        math.log1p(len(words)),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(w.isupper() and len(w) > 1 for w in counts) / kinds,
        sum(w[-1] not in ".,;:?)" and not w[-1].isalnum() for w in counts) / kinds,
        sum(c for w, c in counts.items() if not any(map(str.isalnum, w))) / n,
        min(40.0, len(text) / n),
        1 - len(set(lines)) / len(lines),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 10_000) -> list[float]:
    """Weights of the text features, constant first, from at most ``most`` documents of each label.

    ``labels`` has ``quality`` (1 good, 0 not) by id.  Without labels of both kinds
    every document counts as good.
    """
    known = labels.where("quality is not null").select(id_col, F.col("quality").cast("int").alias("quality"))
    order = [F.xxhash64(id_col), F.col(id_col)]
    picked = known.where("quality = 1").orderBy(*order).limit(most).unionByName(known.where("quality = 0").orderBy(*order).limit(most))
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(picked), id_col).select(_features("text").alias("x"), "quality").toPandas()
    if rows.quality.nunique() < 2:
        return [5.0, *[0.0] * N_FEATURES]
    x, y = np.array(rows.x.tolist(), float), rows.quality.to_numpy(float)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    w = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += 0.7 * np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.5 * np.eye(len(w)), z.T @ (y - p) - 0.5 * w)
    slopes = w[1:] / spread
    # The sample has the labels in equal shares at most; the corpus's own share is put back.
    base = known.agg(F.avg("quality")).first()[0]
    shift = math.log(base / (1 - base)) - math.log(y.mean() / (1 - y.mean()))
    return [float(w[0] - slopes @ mean + shift), *slopes.tolist()]


def shrunk(groups: DataFrame, prior: Column, total: float) -> tuple[float, Column]:
    """Strength of the pull towards ``prior``, in documents, and the posterior of groups (``n``, ``good``).

    By the method of moments: the less the groups differ beyond chance, the
    stronger the pull.
    """
    spread, chance, count = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2)), F.sum(prior * (1 - prior)), F.count("*")
    ).first()
    n = max(total, 1.0)
    beyond = max(((spread or 0.0) - (chance or 0.0)) / n, 1e-6)
    strength = min(max((chance or 0.0) / max(count, 1) / beyond, 1.0), 1e4)
    return strength, (F.col("good") + strength * prior) / (F.col("n") + strength)


def classify(docs: DataFrame, weights: list[float], host: Column, path: Column, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``text_score``, ``host_quality``, ``path_quality``, ``score`` and ``predicted``.

    All are from 0 to 1; ``predicted`` is 1 for good documents.  Hosts and paths
    without a name count as one each, and null texts are empty.  Input columns with
    the names of new ones are replaced.
    """
    names = ["text_score", "host_quality", "path_quality", "score", "predicted"]
    x = F.col("_x")
    odds = F.lit(weights[0]) + sum(F.lit(w) * x[i] for i, w in enumerate(weights[1:]))
    key = {"_host": F.coalesce(host.cast("string"), F.lit("")), "_path": F.coalesce(path.cast("string"), F.lit(""))}
    rows = docs.drop(*names).withColumns({**key, "_x": _features(text_col)}).withColumn("text_score", 1 / (1 + F.exp(-odds))).drop("_x")

    paths = stored(rows.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")), "paths")
    n, good = paths.agg(F.sum("n"), F.sum("good")).first()
    if not n:
        return rows.select(*docs.drop(*names).columns, *[F.lit(None).cast("int" if c == "predicted" else "double").alias(c) for c in names])
    mean = good / n
    hosts = stored(paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "hosts")
    hosts = hosts.select("_host", shrunk(hosts, F.lit(mean), n)[1].alias("host_quality"))
    below = stored(paths.join(hosts, "_host"), "path-priors")
    below = stored(below.select("_host", "_path", "host_quality", shrunk(below, F.col("host_quality"), n)[1].alias("path_quality")), "path-posteriors")

    out = rows.join(below, ["_host", "_path"]).drop("_host", "_path")
    shifted = _logit(F.col("text_score")) + _logit(F.col("path_quality")) - _logit(F.lit(mean))
    return out.withColumn("score", 1 / (1 + F.exp(-shifted))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
