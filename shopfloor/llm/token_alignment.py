"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into spans of bytes.  Wherever a token of each ends at
the same byte, a group of aligned tokens ends.  Most groups hold one token of
each with the same bytes; an array from the ids of one tokenizer to those of the
other knows these pairs beforehand, and they are counted in vectors as long as
the vocabulary.  Only the links of other groups are shuffled as pairs of ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopfloor.llm import sentencepiece_codec as codec
from shopfloor.session import stored

#: How byte-level tokenizers cut a text into the parts that their merges stay within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points that are encoded at a time.
BATCH_CHARS = 1 << 19
#: Frequent pairs of ids that each task looks up itself.
KNOWN_PAIRS = 1 << 18
_BLANK = re.compile(r"\s{1000}")


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file; special tokens are never recognised in texts."""

    def __init__(self, spec: str):
        found = json.loads(spec)
        special = {t["content"] for t in found["added_tokens"]}
        of, vocab = _byte_of_char(), found["model"]["vocab"]
        ranks = {bytes(of[c] for c in token): i for token, i in vocab.items() if token not in special}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in found["model"]["merges"]]
        if found["normalizer"] or found["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("only plain byte-level tokenizers whose ids follow their merges can be read")
        self.bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._coder = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._patient = Tokenizer.from_str(spec)
        self._patient.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The faster coder's pattern matching runs out of stack on very long white space.
        return [self._patient.encode(" " + t, add_special_tokens=False).ids if _BLANK.search(t) else self._coder.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        pieces = [dict(codec.fields(value)) for number, value in codec.fields(model) if number == 1]
        self.is_byte = np.array([p.get(3, codec.NORMAL) == codec.BYTE for p in pieces])
        self.bytes = [bytes([int(p[1][3:5], 16)]) if b else p[1].replace(codec.MARK.encode(), b" ") for p, b in zip(pieces, self.is_byte)]
        self._coder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._coder.encode(texts, num_threads=1)


class Aligner:
    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        whole = {t: i for i, t in enumerate(self.b.bytes) if self.b.is_byte[i]} | {t: i for i, t in enumerate(self.b.bytes) if not self.b.is_byte[i]}
        #: The id of B whose bytes are those of each id of A, or -1.
        self.same = np.array([whole.get(t, -1) if t else -1 for t in self.a.bytes])
        self.lengths = [np.array([len(t) for t in side.bytes]) for side in (self.a, self.b)]
        names = [str(i).encode() for i in range(max(len(self.a.bytes), len(self.b.bytes)))]
        self._names = [n + end for end in (b",", b"|", b";") for n in names]

    def tokens(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of both sides; none where B does not spell the text with a space before it, as A always does."""
        out = []
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            good = text and b"".join(map(self.b.bytes.__getitem__, b)) == b" " + text.encode()
            out.append((a, b) if good else ([], []))
        return out

    def align(self, texts: list[str]) -> pa.RecordBatch:
        found = self.tokens(texts)
        n = [np.array([len(f[s]) for f in found], np.int64) for s in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(f[s] for f in found), np.int64, n[s].sum()) for s in (0, 1)]
        ends = [np.cumsum(self.lengths[s][ids[s]]) for s in (0, 1)]
        last = [np.cumsum(n[s]) for s in (0, 1)]
        size = np.concatenate([[0], ends[0]])[last[0]]  # bytes up to the end of each text

        # Between two neighbouring ends, of either side, lies one link.  Ends are marked by byte.
        marks = np.zeros((2, size[-1] + 1 if len(size) else 1), bool)
        for mark, end in zip(marks, ends):
            mark[end] = True
        cuts, links = np.flatnonzero(marks[0] & marks[1]), np.flatnonzero(marks[0] | marks[1])
        before = lambda mark: np.cumsum(mark) - mark  # how many ends lie before a byte
        a, b = ids[0][before(marks[0])[links]], ids[1][before(marks[1])[links]]
        groups = before(marks[0] & marks[1])
        doc = np.searchsorted(size, links)
        group = [groups[e] for e in ends]
        members = [np.bincount(g, minlength=len(cuts)) for g in group]
        at = groups[links]
        plain = (members[0][at] == 1) & (members[1][at] == 1) & (self.same[a] == b)

        width = len(self.b.bytes)
        same, same_n = np.unique(doc[plain] * len(self.same) + a[plain], return_counts=True)
        pairs = len(self.same) * width
        odd, odd_n = np.unique(doc[~plain] * pairs + a[~plain] * width + b[~plain], return_counts=True)
        count = lambda d: np.bincount(d, minlength=len(texts))
        lists = lambda d, values: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count(d))]).astype(np.int32)), pa.array(values))
        return pa.RecordBatch.from_pydict(
            {
                "n_a": pa.array(n[0]), "n_b": pa.array(n[1]), "n_groups": pa.array(count(np.searchsorted(size, cuts))), "n_links": pa.array(count(doc)),
                "groups": self._spelt(ids, group, members, last),
                "same": lists(same // len(self.same), (same % len(self.same)).astype(np.int32)), "same_n": lists(same // len(self.same), same_n.astype(np.int32)),
                "pairs": lists(odd // pairs, odd % pairs), "pairs_n": lists(odd // pairs, odd_n.astype(np.int32)),
            }
        )

    def _spelt(self, ids, group, members, last) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        total = [np.cumsum(m) for m in members]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for s in (0, 1):
            place = np.arange(len(ids[s]))
            final = place + 1 == total[s][group[s]]
            before = total[0][group[1]] if s else (total[1] - members[1])[group[0]]
            order[place + before] = ids[s] + len(self._names) // 3 * np.where(final, s + 1, 0)
        names = list(map(self._names.__getitem__, order.tolist()))
        ends = (last[0] + last[1]).tolist()
        return pa.array([b"".join(names[i:j])[:-1].decode() for i, j in zip([0, *ends], ends)], pa.string())


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``BATCH_CHARS`` bytes of text, each at least one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(ends):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + BATCH_CHARS, side="right")))
        yield i, j
        i = j


_INTS, _LONGS = T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())
_NEW = {
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), T.LongType()),
    "groups": T.StringType(), "same": _INTS, "same_n": _INTS, "pairs": _LONGS, "pairs_n": _INTS,
}


def align(docs: DataFrame, byte_level: str, pieces: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the aligned tokens of each text.

    ``byte_level`` is the content of the JSON file of tokenizer A and ``pieces`` that
    of the model file of tokenizer B.  A encodes the text with a space before it,
    which B adds itself; control strings in a text are plain text.  New columns:

    * ``n_a``, ``n_b``, ``n_groups``: tokens of each side, and groups of them.
    * ``n_links``: pairs of an A and a B token that share bytes.
    * ``groups``: the ids, as in ``a1,a2|b1;a3|b2,b3``.
    * ``same``, ``same_n``: A ids that match the B id of the same bytes one to one, and how often.
    * ``pairs``, ``pairs_n``: the other links as ``a * (size of B) + b``, and how often.

    A text that is null, empty or that either side does not spell byte by byte has
    no tokens: zeros, an empty string and empty lists.  Input columns with the names
    of new ones are replaced.
    """
    docs = docs.drop(*_NEW)

    def find(batches):
        for batch in batches:
            texts = batch.column(text_col)
            for i, j in _parts(texts):
                new = aligner(byte_level, pieces).align(texts.slice(i, j - i).fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns, *new.columns], [*batch.schema.names, *new.schema.names])

    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, *(T.StructField(c, t) for c, t in _NEW.items())]))


def _same_counts(rows: DataFrame, size: int) -> DataFrame:
    """``a`` and ``n``: how often each A id matches one to one, counted in one vector per task."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, batch.column("same").flatten().to_numpy(), batch.column("same_n").flatten().to_numpy())
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["a", "n"])

    return rows.select("same", "same_n").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))


def link_counts(rows: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``pair``, ``n`` and ``best`` for each pair of ids linked in the texts that ``align`` returned.

    ``n`` counts its links in all texts, and ``best`` tells whether no A id is linked
    to the pair's B id more often.
    """
    both = aligner(byte_level, pieces)
    width = len(both.b.bytes)
    same = rows.sparkSession.createDataFrame(pa.table({"a": np.flatnonzero(both.same >= 0), "b": both.same[both.same >= 0]}))
    plain = _same_counts(rows, len(both.same)).join(F.broadcast(same), "a").select((F.col("a") * width + F.col("b")).alias("pair"), "n")
    others = rows.select(F.explode(F.arrays_zip("pairs", "pairs_n")).alias("p")).groupBy("p.pairs").agg(F.sum("p.pairs_n").alias("n"))
    total = stored(plain.unionByName(others.withColumnRenamed("pairs", "pair")).groupBy("pair").agg(F.sum("n").alias("n")), "link-counts")
    most = total.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("most"))
    return total.join(most, F.col("pair") % width == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, byte_level: str, pieces: bytes, known: int = KNOWN_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of its lists of ids.

    ``count_sum`` adds up, over the links of a text, how often the two ids are linked
    in all texts.  ``n_best`` counts the links whose pair is the most frequent of its
    B id, ties included.  ``aligned`` comes from ``align``; its other columns stay.

    The ``known`` most frequent pairs are looked up in each task, and the others are
    joined; the result does not depend on that number.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    counts = stored(link_counts(rows, byte_level, pieces), "rated-links")
    width, same = len(aligner(byte_level, pieces).b.bytes), aligner(byte_level, pieces).same
    # As many rows as the vocabulary has ids at most.
    ids = rows.sparkSession.createDataFrame(pa.table({"pair": np.flatnonzero(same >= 0) * width + same[same >= 0]}))
    plain = counts.join(F.broadcast(ids), "pair").toPandas()
    top = counts.join(F.broadcast(ids), "pair", "left_anti").orderBy(F.desc("n"), "pair").limit(known).toPandas().sort_values("pair")
    times, best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    times[plain.pair // width], best[plain.pair // width] = plain.n, plain.best
    pairs = np.concatenate([plain.pair, top.pair]).astype(np.int64)
    order = np.argsort(pairs)
    pairs, pair_times, pair_best = pairs[order], np.concatenate([plain.n, top.n])[order].astype(np.int64), np.concatenate([plain.best, top.best])[order].astype(np.int64)

    def weigh(batches):
        for batch in batches:
            lists = {c: batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("same", "same_n", "pairs", "pairs_n")}
            ends = [np.concatenate([[0], np.cumsum(np.asarray(batch.column(c).value_lengths()))]) for c in ("same", "pairs")]
            at = np.minimum(np.searchsorted(pairs, lists["pairs"]), max(len(pairs) - 1, 0))
            found = pairs[at] == lists["pairs"] if len(pairs) else np.zeros(len(at), bool)
            sums = []
            for by_id, by_pair in ((best, pair_best), (times, pair_times)):
                one = np.concatenate([[0], np.cumsum(lists["same_n"] * by_id[lists["same"]])])
                two = np.concatenate([[0], np.cumsum(np.where(found, lists["pairs_n"] * by_pair[at], 0) if len(pairs) else np.zeros(0, np.int64))])
                sums.append(pa.array(one[ends[0][1:]] - one[ends[0][:-1]] + two[ends[1][1:]] - two[ends[1][:-1]]))
            left = np.concatenate([[0], np.cumsum(~found)])[ends[1]].astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(left), pa.array(lists[c][~found])) for c in ("pairs", "pairs_n")]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *sums, *rest], ["_row", "n_best", "count_sum", "pairs", "pairs_n"])

    weighed = rows.select("_row", "same", "same_n", "pairs", "pairs_n").mapInArrow(weigh, "_row long, n_best long, count_sum long, pairs array<long>, pairs_n array<long>")
    weighed = stored(weighed, "weighed-links")
    each = weighed.select("_row", F.explode(F.arrays_zip("pairs", "pairs_n")).alias("p")).select("_row", F.col("p.pairs").alias("pair"), F.col("p.pairs_n").alias("times"))
    rare = each.join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum")
    )
    out = rows.drop("same", "same_n", "pairs", "pairs_n").join(weighed.select("_row", "n_best", "count_sum"), "_row").join(rare, "_row", "left")
    total = {c: F.col(c) + F.coalesce(r, F.lit(0)) for c, r in (("n_best", "rare_best"), ("count_sum", "rare_sum"))}
    return out.withColumns(total).drop("_row", "rare_best", "rare_sum")
