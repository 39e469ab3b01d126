"""Suffix-array deduplication: remove byte strings that occur more than once.

A string of ``length`` bytes that starts at two places, in one document or in
two, goes at both.  Candidates come from runs of windows that share an anchor
(see ``windows``); a run whose whole content occurs twice is settled at once.
The rest, the edges of copied passages, are cut out as segments and put
together by anchor.  Each task sorts the suffixes of its segments and expands
intervals of the Burrows-Wheeler transform backwards, breadth first, which
finds common prefixes by increasing length and stops at ``length``.

An anchor with very many different segments would make one task grow with the
corpus.  Its windows are counted by hash in Spark instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import windows
from shopfloor.session import stored

GRAM = 150
#: Segments of one anchor that a task sorts at most; more are counted by hash.
SEGMENTS_PER_ANCHOR = 1000
#: Ends a segment.  No UTF-8 text has this byte, and it sorts after all others.
END = 0xFF


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order, by prefix doubling from eight bytes on."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(7, np.uint8)]).tobytes()
    keys = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    rank = np.zeros(n, np.int64)
    open_, keys, depth = np.arange(n), keys[order], 8
    while True:
        new = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:-1])
        begin = np.maximum.accumulate(np.where(new[:-1], np.arange(len(keys)), 0))
        rank[order[open_]] = open_[begin]
        open_ = open_[~(new[:-1] & new[1:])]
        if not len(open_):
            return order
        rows = order[open_]
        after = rows + depth
        keys = (rank[rows] << 32) | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(keys, kind="stable")
        order[open_], keys = rows[by], keys[by]
        depth *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Marks each place of ``text`` whose next ``length`` bytes also start elsewhere.

    ``text`` ends with ``END``.  Places with an ``END`` among those bytes may be
    marked too; the caller leaves them out.
    """
    n = len(text)
    order = suffix_array(text)
    before = text[order - 1]
    back = np.argsort(before, kind="stable")
    forth = np.empty(n, np.int64)
    forth[back] = np.arange(n)
    same = before[back][1:] == before[back][:-1]
    earlier, later = np.full(n, -1), np.full(n, n)
    earlier[back[1:][same]] = back[:-1][same]
    later[back[:-1][same]] = back[1:][same]

    # split[k]: the suffixes k-1 and k are known to differ within the first bytes.
    split = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(length):
        size = high - low + 1
        which = np.repeat(np.arange(len(low)), size)
        rows = np.arange(len(which)) + np.repeat(low - (np.cumsum(size) - size), size)
        extends = before[rows] != END
        first = np.sort(forth[rows[extends & (earlier[rows] < low[which])]])
        last = np.sort(forth[rows[extends & (later[rows] > high[which])]])
        fresh = ~split[last + 1]
        low, high = first[fresh], last[fresh]
        split[high + 1] = True
        if not len(low):
            break
    split[0] = split[n] = True
    found = np.zeros(n, bool)
    found[order] = ~(split[:-1] & split[1:])
    return found


def _segments(texts: DataFrame, length: int) -> DataFrame:
    """Cut the bytes of each of a text's ``runs`` out of it."""

    def cut(batches):
        for batch in batches:
            texts, runs = batch.column("text").cast(pa.binary()), batch.column("runs")
            for i in range(len(batch)):
                data, found = texts[i].as_py() or b"", runs[i].as_py()
                yield pa.RecordBatch.from_pydict(
                    {
                        "_id": [batch.column("_id")[i].as_py()] * len(found),
                        "_key": [batch.column("_key")[i].as_py()] * len(found),
                        **{c: [r[c] for r in found] for c in ("at", "n", "anchor", "single")},
                        "bytes": [data[r["at"] : r["at"] + r["n"] - 1 + length] for r in found],
                    },
                    pa.schema(_SEGMENT),
                )

    return texts.mapInArrow(cut, "_id long, _key long, at int, n int, anchor long, single boolean, bytes binary")


_SEGMENT = {"_id": pa.int64(), "_key": pa.int64(), "at": pa.int32(), "n": pa.int32(), "anchor": pa.int64(), "single": pa.bool_(), "bytes": pa.binary()}


def _anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join rows sorted by anchor to tables of about ``windows.BLOCK_BYTES`` that keep each anchor whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) < windows.BLOCK_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        anchors = rows.column("anchor").to_numpy()
        sizes = np.cumsum(rows.column("n").to_numpy() + 500)
        begin = 0
        ends = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        for end in ends:
            if sizes[end - 1] - (sizes[begin - 1] if begin else 0) >= windows.BLOCK_BYTES:
                yield rows.slice(begin, end - begin)
                begin = end
        held = rows.slice(begin).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _sorted_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Windows of single segments that another segment of the anchor, or the segment itself, repeats."""

    def find(batches):
        for rows in _anchor_groups(batches):
            n = rows.column("n").to_numpy()
            text = np.frombuffer(b"".join(b.as_py() + b"\xff" for b in rows.column("bytes")), np.uint8)
            begin = np.cumsum(n + length) - (n + length)
            found = repeated_starts(text, length)
            n = np.where(rows.column("single").to_numpy(), n, 0)
            row = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            hit = found[begin[row] + place]
            row, place = row[hit], place[hit]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
            first = np.flatnonzero(new)
            row, place, n = row[first], place[first], np.diff(np.append(first, len(row)))
            out = rows.select(["_id", "_key", "at"]).take(pa.array(row))
            at = out.column("at").to_numpy() + place
            yield from pa.table(
                {"_id": out.column("_id"), "_key": out.column("_key"), "at": pa.array(at.astype(np.int32)), "n": pa.array(n.astype(np.int32))}
            ).to_batches()

    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(find, "_id long, _key long, at int, n int")


def _counted_repeats(segments: DataFrame, unit: windows.Unit) -> DataFrame:
    """The same windows, found by counting the hash of each."""
    own = F.struct("_id", "_key", "at", "single")
    parts = segments.select(
        F.monotonically_increasing_id().alias("_id"), F.lit(0).cast("long").alias("_key"), F.col("bytes").alias("text"),
        F.array(F.struct(F.lit(0).alias("at"), "n")).alias("runs"), own.alias("own"),
    )
    parts = stored(parts, "hot-segments")
    each = stored(windows.window_hashes(parts, unit), "hot-windows")
    often = stored(each.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash"), "hot-repeats")
    found = each.join(often, "hash").groupBy("_id").agg(F.collect_list("at").alias("places"))
    found = found.join(parts.where("own.single").select("_id", "own"), "_id")
    return found.select("own._id", "own._key", F.explode("places").alias("place"), "own.at").select("_id", "_key", (F.col("at") + F.col("place")).alias("at"), F.lit(1).alias("n"))


def repeated_byte_runs(texts: DataFrame, length: int, segments_per_anchor: int = SEGMENTS_PER_ANCHOR) -> DataFrame:
    """Runs of windows (``_id``, ``_key``, ``at``, ``n``) whose bytes also start elsewhere."""
    unit = windows.Bytes(length, min(GRAM, length))
    runs = windows.run_table(texts, unit)
    shared = stored(runs.groupBy("anchor").agg(F.count("*").alias("times"), F.max("twice").alias("twice")).where("times > 1 or twice").select("anchor"), "anchors")
    hits = stored(runs.join(shared, "anchor"), "shared-runs")
    contents = stored(
        hits.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("_id", "_key", "at", "n")).alias("one")),
        "contents",
    )
    whole = hits.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select("_id", "_key", "at", "n")

    # Only anchors with a content that occurs once are still open.
    open_ = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"), F.max("twice").alias("twice"))
    open_ = open_.where("least = 1 and (kinds > 1 or twice)").select("anchor", (F.col("kinds") > segments_per_anchor).alias("hot"))
    open_ = stored(open_, "open-anchors")
    ones = contents.join(open_, "anchor").select("one.*", "anchor", (F.col("copies") == 1).alias("single"))
    per_text = ones.groupBy("_id", "_key").agg(F.collect_list(F.struct("at", "n", "anchor", "single")).alias("runs"))
    segments = stored(_segments(texts.join(per_text, ["_id", "_key"]), length), "segments").join(open_, "anchor")
    found = _sorted_repeats(segments.where("not hot").drop("hot"), length)
    return whole.unionByName(found).unionByName(_counted_repeats(segments.where("hot"), unit))


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False
) -> DataFrame:
    """``docs`` with the columns ``n_bytes``, ``n_removed``, ``removed`` and ``kept_bytes``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes covers it that
    also starts anywhere else, in the same document or another.  Overlaps count,
    and strings are judged on the input.  ``removed`` lists the maximal removed
    runs as (start, end) and ``kept_bytes`` holds the other bytes; a run can start
    or end inside a character.  With ``whole_characters``, ``kept_bytes`` leaves out
    the remains of such characters, so that it is valid text; ``n_removed`` does not
    count them.

    A null text is empty.  Rows that repeat another row remove each other's texts.
    Input columns with the names of new ones are replaced.
    """
    rows = windows.keyed(docs, id_col, text_col)
    texts = rows.select("_id", "_key", F.col(text_col).alias("text"))
    spans = repeated_byte_runs(texts, length).groupBy("_id", "_key").agg(F.collect_list(F.struct("at", "n")).alias("_runs"))

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,removed:array<struct<start:int,end:int>>,kept_bytes:binary>")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([_cut(t, r, length, whole_characters) for t, r in zip(text, runs)], _CUT)

    out = rows.join(spans, ["_id", "_key"], "left").withColumn("_cut", cut(text_col, "_runs"))
    return out.withColumns({c: F.col(f"_cut.{c}") for c in ("n_bytes", "n_removed", "removed", "kept_bytes")}).drop("_id", "_key", "_runs", "_cut")


_CUT = pa.struct(
    {"n_bytes": pa.int64(), "n_removed": pa.int64(), "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})), "kept_bytes": pa.binary()}
)


def _cut(text: pa.Scalar, runs: pa.Scalar, length: int, whole_characters: bool) -> dict:
    data = text.as_buffer().to_pybytes() if text.is_valid else b""
    spans, kept = [], data
    if runs.is_valid:
        found = runs.values
        starts, ends = windows.merged(found.field("at").to_numpy(), found.field("n").to_numpy(), length, len(data))
        spans = list(zip(starts.tolist(), ends.tolist()))
        kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
    n_removed = len(data) - len(kept)
    if whole_characters and n_removed:
        kept = kept.decode(errors="ignore").encode()
    return {"n_bytes": len(data), "n_removed": n_removed, "removed": [{"start": a, "end": b} for a, b in spans], "kept_bytes": kept}
