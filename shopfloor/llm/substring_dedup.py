"""Substring deduplication: remove word sequences that an earlier document already holds.

Every window of ``length`` words gets a Rabin-Karp hash.  Windows travel as runs
that share an anchor (see ``windows``).  A run whose whole content an earlier
document holds goes at once.  Where runs of one anchor differ, at the edges of
copied passages, their single windows are counted by hash.  Overlapping windows
merge into maximal removal intervals.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import windows
from shopfloor.session import stored

GRAM = 10


def repeated_word_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows (``_id``, ``_key``, ``at``, ``n``) that also start in a text of smaller id."""
    unit = windows.Words(length, min(GRAM, length))
    runs = windows.run_table(texts, unit)
    shared = stored(
        runs.groupBy("anchor")
        .agg(F.min("_id").alias("lo"), F.max("_id").alias("hi"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("lo < hi")
        .select("anchor", "lo", "mixed"),
        "anchors",
    )
    hits = stored(runs.join(shared, "anchor"), "shared-runs")
    same = hits.where("not mixed and _id > lo").select("_id", "_key", "at", "n")

    contents = stored(hits.where("mixed").groupBy("anchor", "content").agg(F.min("_id").alias("first")), "contents")
    mixed = hits.where("mixed").join(contents, ["anchor", "content"])
    later = mixed.where("_id > first").select("_id", "_key", "at", "n")
    per_text = mixed.where("_id = first").groupBy("_id", "_key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    edges = stored(windows.window_hashes(texts.join(per_text, ["_id", "_key"]), unit), "windows")
    first = stored(edges.groupBy("hash").agg(F.min("_id").alias("lo"), F.max("_id").alias("hi")).where("lo < hi").select("hash", "lo"), "repeated-windows")
    alone = edges.join(first, "hash").where("_id > lo").select("_id", "_key", "at", F.lit(1).alias("n"))
    return same.unionByName(later).unionByName(alone)


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    A word goes if a window of ``length`` words covers it whose word sequence also
    starts in a document with a smaller id.  Windows are judged on the input.
    ``removed`` lists the maximal intervals of removed words as (start, end), and
    ``kept_text`` holds the other words, joined by one space.

    A null or empty text has no words.  Rows that share an id never remove each
    other's words, and a null id counts as the largest.  Input columns with the
    names of new ones are replaced.
    """
    rows = windows.keyed(docs, id_col, text_col)
    texts = rows.select("_id", "_key", F.col(text_col).alias("text"))
    spans = repeated_word_runs(texts, length).groupBy("_id", "_key").agg(F.collect_list(F.struct("at", "n")).alias("_runs"))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,removed:array<struct<start:int,end:int>>,kept_text:string>")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([_cut(t, r, length) for t, r in zip(text, runs)], _CUT)

    out = rows.join(spans, ["_id", "_key"], "left").withColumn("_cut", cut(text_col, "_runs"))
    return out.withColumns({c: F.col(f"_cut.{c}") for c in ("n_words", "n_removed", "removed", "kept_text")}).drop("_id", "_key", "_runs", "_cut")


_CUT = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})), "kept_text": pa.string()}
)


def _cut(text: pa.Scalar, runs: pa.Scalar, length: int) -> dict:
    # bytes.split() splits at ASCII white space only.
    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
    spans = []
    kept = words
    if runs.is_valid:
        found = runs.values
        starts, ends = windows.merged(found.field("at").to_numpy(), found.field("n").to_numpy(), length, len(words))
        spans = list(zip(starts.tolist(), ends.tolist()))
        kept = [w for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(words)]) for w in words[a:b]]
    return {
        "n_words": len(words),
        "n_removed": len(words) - len(kept),
        "removed": [{"start": a, "end": b} for a, b in spans],
        "kept_text": b" ".join(kept).decode(errors="replace"),
    }
