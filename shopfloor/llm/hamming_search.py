"""Exact top-k search over binary codes by incremental multi-index hashing.

Each 64-bit word of a code is cut into four segments of 16 bits, each with a table
from segment value to codes.  If two codes of s segments differ in fewer than
s (r + 1) bits, some segment of theirs differs in r bits at most.  A search therefore looks up all
segment values within radius 0, 1, 2 and so on, verifies the codes it finds, and
stops as soon as its k-th distance is below that bound.

Queries and codes are dealt into blocks; every block of queries meets every
block of codes in a task of its own, and the best of all blocks are merged.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import stored

BITS = 16
CODES_PER_BLOCK, QUERIES_PER_BLOCK = 200_000, 20_000


def sign_code(vector: Column) -> Column:
    """A 64-bit code with bit i set if dimension i is positive; null or missing dimensions are not.

    For vectors of 64 dimensions at most; ``sign_words`` takes longer ones.
    """
    bits = F.transform(F.slice(F.coalesce(vector, F.array().cast("array<float>")), 1, 64), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) > 64, F.raise_error(F.lit("the vector has more than 64 dimensions"))).otherwise(code)


def sign_words(vector: Column) -> Column:
    """The signs of all dimensions, as an array with a ``sign_code`` for each 64 of them and one at least.

    Null for a null vector, which a search leaves out.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(vector), F.lit(1)), F.lit(64))
    return F.when(vector.isNotNull(), F.transform(starts, lambda i: sign_code(F.slice(vector, i, 64))))


@lru_cache(maxsize=None)
def masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(BITS), radius)], np.int64)


def matrix(codes: pd.Series, words: int) -> np.ndarray:
    """One row of ``words`` numbers for each code; missing words are zero."""
    out = np.zeros((len(codes), words), np.int64)
    for row, code in zip(out, codes):
        row[: len(code)] = code
    return out


def search(codes: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, places in ``codes`` and distances of all codes up to the k-th distance.

    Both have a row for each code and a column for each 64-bit word.
    Ties with the k-th are all returned, so that the caller can order them.
    """
    parts = codes.view(np.uint16)
    segments = parts.shape[1]
    tables = []
    for s in range(segments):
        order = np.argsort(parts[:, s], kind="stable")
        tables.append((order, np.concatenate([[0], np.cumsum(np.bincount(parts[:, s], minlength=1 << BITS))])))
    found = []
    for query in queries:
        own = query.view(np.uint16)
        seen = np.zeros(len(codes), bool)
        for radius in range(BITS + 1):
            for (order, ends), value in zip(tables, own):
                probes = masks(radius) ^ int(value)
                begin, size = ends[probes], ends[probes + 1] - ends[probes]
                at = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
                seen[order[at]] = True
            places = np.flatnonzero(seen)
            distance = np.bitwise_count((codes[places] ^ query).view(np.uint64)).sum(axis=1, dtype=np.int64)
            # Everything below this distance has been seen by now.
            covered = segments * (radius + 1)
            if len(places) >= k and (kth := np.partition(distance, k - 1)[k - 1]) < covered or radius == BITS:
                near = distance <= (kth if len(places) >= k else segments * BITS)
                found.append((places[near], distance[near]))
                break
    return found


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query: ``query_id``, ``rank``, ``id``, ``distance``.

    Both inputs have ``id`` and ``code`` (a 64-bit number, or an array of them).  Ties go to the smaller
    id.  A query does not find the row with its own id.  Null codes are left out,
    and fewer rows come back if there are fewer than ``k`` codes.
    """
    codes, queries = (t if t.schema["code"].dataType.typeName() == "array" else t.withColumn("code", F.when(F.col("code").isNotNull(), F.array("code"))) for t in (codes, queries))
    # Of equal codes, only the smallest k + 1 ids can be among the nearest.
    salted = Window.partitionBy("code", "salt").orderBy("id")
    each = Window.partitionBy("code").orderBy("id")
    few = codes.where("code is not null and id is not null").select("id", "code", F.pmod(F.xxhash64("id"), F.lit(64)).alias("salt"))
    few = few.withColumn("n", F.row_number().over(salted)).where(F.col("n") <= k + 1)
    few = stored(few.withColumn("n", F.row_number().over(each)).where(F.col("n") <= k + 1).select("id", "code"), "codes")
    asked = stored(queries.where("code is not null and id is not null").select("id", "code"), "queries")

    n_codes, n_queries = -(-few.count() // CODES_PER_BLOCK) or 1, -(-asked.count() // QUERIES_PER_BLOCK) or 1
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = few.select("id", "code", F.pmod(F.hash("code"), F.lit(n_codes)).alias("c"), blocks(n_queries).alias("q"))
    right = asked.select("id", "code", blocks(n_codes).alias("c"), F.pmod(F.hash("id"), F.lit(n_queries)).alias("q"))

    def meet(some: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if some.empty or ask.empty:
            return pd.DataFrame({"query_id": [], "id": [], "distance": []})
        ids = some.id.to_numpy()
        rows, words = [], max(some.code.map(len).max(), ask.code.map(len).max())
        for query, (places, distance) in zip(ask.id, search(matrix(some.code, words), matrix(ask.code, words), k + 1)):
            best = np.lexsort((ids[places], distance))[: k + 1]
            rows.append(pd.DataFrame({"query_id": query, "id": ids[places][best], "distance": distance[best].astype(np.int32)}))
        return pd.concat(rows)

    met = left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInPandas(meet, "query_id long, id long, distance int")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return met.where("id != query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
