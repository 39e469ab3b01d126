"""SimHash near-duplicate groups over a byte-position index.

A fingerprint has 64 bits, each set if over half of the text's shingle hashes
have it.  Two fingerprints that differ in at most two bits share at least six of
their eight bytes, and so both byte pairs of some two of the four pairs.  The
index posts each distinct fingerprint under those six choices of four bytes.
Within a posting, the shared positional bytes of each pair are tallied, pairs
with fewer than six are dropped, and the rest are verified bit by bit.

Pairs grow with the square of a posting.  The members of a crowded posting are
linked through the values one bit away instead: two fingerprints are within two
bits exactly when they have such a value in common.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.components import connected_components
from shopfloor.session import stored

SEED = 42
MAX_BITS = 2
#: Members of a posting whose pairs are tallied; more are linked through near values.
POSTING = 40


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: ASCII letters in lower case, words between ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle, len(words))
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, (ends[k - 1 :] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with ``_print``, the fingerprint as a signed 64-bit number; 0 for a text without words."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0 for t in texts], pa.int64())

    return docs.withColumn("_print", of(text_col))


def near_links(prints: DataFrame, posting: int = POSTING) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints ``_print`` within two bits of each other."""
    pair = [F.shiftrightunsigned("_print", 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = F.array(*[F.struct(F.lit(10 * i + j).alias("at"), (pair[i] * 65536 + pair[j]).alias("bytes")) for i, j in combinations(range(4), 2)])
    index = stored(prints.select("_print", F.explode(keys).alias("key")).select("_print", "key.*"), "postings")
    sizes = stored(index.groupBy("at", "bytes").agg(F.count("*").alias("n")).where("n > 1"), "posting-sizes")

    few = index.join(sizes.where(F.col("n") <= posting), ["at", "bytes"]).drop("n")
    pairs = few.withColumnRenamed("_print", "a").join(few.withColumnRenamed("_print", "b"), ["at", "bytes"]).where("a < b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftrightunsigned(differ, 8 * i).bitwiseAND(0xFF) == 0).cast("int") for i in range(8))
    verified = pairs.where((shared >= 8 - MAX_BITS) & (F.bit_count(differ) <= MAX_BITS)).select("a", "b")

    crowded = index.join(sizes.where(F.col("n") > posting), ["at", "bytes"]).select("_print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    near = crowded.select("_print", F.explode(flips).alias("flip")).select("_print", F.col("_print").bitwiseXOR(F.col("flip")).alias("near"))
    near = stored(near, "near-values")
    hubs = stored(near.groupBy("near").agg(F.min("_print").alias("a"), F.max("_print").alias("z")).where("a < z").select("near", "a"), "near-hubs")
    through = near.join(hubs, "near").where("_print > a").select("a", F.col("_print").alias("b"))
    return verified.unionByName(through).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, posting: int = POSTING) -> DataFrame:
    """``docs`` with ``fingerprint`` (16 hex digits), ``component_id`` and ``component_root``.

    Documents are linked if their fingerprints differ in two bits at most, and
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  A text without words has fingerprint zero and is linked like any
    other.  A null id is never the smallest unless a group has no other.
    ``component_root`` is a fingerprint of the group as a number; it tells groups
    apart and is never null.  Repeated rows stay and share a group.  Input columns with the names of new
    ones are replaced.
    """
    rows = fingerprints(docs, text_col, shingle)
    first = stored(rows.select(F.col(id_col).alias("_id"), "_print").groupBy("_print").agg(F.min("_id").alias("first")), "fingerprints")
    parts = connected_components(near_links(first.select("_print"), posting), "a", "b")
    groups = first.join(parts, F.col("_print") == F.col("node"), "left").select("_print", "first", F.coalesce("component", "_print").alias("root"))
    groups = stored(groups, "fingerprint-groups")
    least = groups.groupBy("root").agg(F.min("first").alias("_least"))
    named = stored(groups.join(least, "root").select("_print", "_least", F.col("root").alias("_root")), "group-ids")
    out = rows.join(named, "_print")
    new = {"fingerprint": F.lpad(F.lower(F.hex("_print")), 16, "0"), "component_id": F.col("_least"), "component_root": F.col("_root")}
    return out.withColumns(new).drop("_print", "_least", "_root")
