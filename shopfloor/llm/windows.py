"""Rolling hashes of all fixed-length windows, and the anchors that group them.

A window is ``length`` consecutive units (words or bytes) of one document.  Its
anchor is the smallest hash among the short grams inside it.  Equal windows have
equal anchors, and neighbouring windows mostly share one, so a document falls
into few *runs*: stretches of consecutive windows with one anchor.  Shuffling
runs instead of windows finds every repeat with a small part of the rows.

All functions take numpy arrays that hold many documents end to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import stored

#: Bytes of text that a task works on at once.  Each takes over 100 bytes of memory meanwhile, and arrays of
#: this length mostly stay in a processor's cache.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
#: Bits of a gram's hash that give way to its place, so that the leftmost of equal grams is found.
_LOW = np.uint64(0xFFFF)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``units[start:end]`` for each span."""
    up, down = _powers(1 << max(10, int(len(units) + 1).bit_length()))
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * up[: len(units)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def rolling_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``length`` units."""
    starts = np.arange(max(0, len(units) - length + 1))
    return span_hashes(units, starts, starts + length)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima within blocks."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    pad = np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)
    blocks = np.concatenate([x, pad]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word of the documents, and words before each document."""
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for each word."""
    return span_hashes(mix(data.astype(np.uint64) + np.uint64(1)), starts, ends)


def byte_units(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte position, made of that byte and the seven after it."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    return mix(np.ndarray((len(data),), "<u8", padded.tobytes(), strides=(1,)) + np.uint64(1))


def runs(grams: np.ndarray, windows: np.ndarray, bounds: np.ndarray, length: int):
    """Runs of windows that share an anchor.

    ``grams`` and ``windows`` are the hashes of all short grams and all windows,
    and ``bounds`` the number of units before each document and after the last.
    Returns for each run its document's index, its first window, its number of
    windows (``length`` at most, so that its first and last window cover it), its
    anchor, a hash of all its content, and whether the anchor occurs in it twice,
    as it does wherever a run holds one window twice.
    """
    width = len(grams) - len(windows) + 1
    place = np.arange(len(grams), dtype=np.uint64) & _LOW
    least = sliding_min((grams & ~_LOW) | place, width)
    at = np.arange(len(windows))
    gram = at + ((least - at.astype(np.uint64)) & _LOW).astype(np.int64)
    doc = np.searchsorted(bounds, at, side="right") - 1
    whole = at + length <= bounds[np.minimum(doc + 1, len(bounds) - 1)]
    at, doc, gram = at[whole], doc[whole], gram[whole]
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none.astype(bool)
    key = grams[gram]
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    begin = np.flatnonzero(new)
    begin = np.flatnonzero((np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))) % length == 0)
    n = np.diff(np.append(begin, len(at)))
    first, last = windows[at[begin]], windows[at[begin] + n - 1]
    content = mix(first + np.uint64(3) * mix(last + n.astype(np.uint64)))
    twice = gram[begin] != gram[begin + n - 1]
    # Where places start again from zero, the leftmost of equal grams may not be the one found: count them there.
    start, stop = at[begin], at[begin] + n - 1 + width
    for i in np.flatnonzero(start // (int(_LOW) + 1) != (stop - 1) // (int(_LOW) + 1)):
        twice[i] = np.count_nonzero(grams[start[i] : stop[i]] == key[begin[i]]) > 1
    return doc[begin], at[begin], n, key[begin].view(np.int64), content.view(np.int64), twice


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into blocks of about ``BLOCK_BYTES`` of text, each at least one row.

    Yields the first row, the row after the last, the bytes of their texts and the
    offset of each text in them; a null text is empty.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, side="right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


class Unit:
    """What a window is made of: how texts are cut into units, and the window and gram lengths."""

    def __init__(self, length: int, gram: int):
        if not 0 < gram <= length < int(_LOW):
            raise ValueError("the gram must be no longer than the window, and the window shorter than 65535 units")
        self.length, self.gram = length, gram

    def hashes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all grams, hashes of all windows, and the units before each document."""
        raise NotImplementedError


class Words(Unit):
    """Words between ASCII white space."""

    def hashes(self, data, offsets):
        starts, ends, bounds = words(data, offsets)
        units = word_units(data, starts, ends)
        return rolling_hashes(units, self.gram), rolling_hashes(units, self.length), bounds


class Bytes(Unit):
    """UTF-8 bytes; the gram needs eight of them at least."""

    def hashes(self, data, offsets):
        units = byte_units(data)[: max(0, len(data) - 7)]
        return rolling_hashes(units, self.gram - 7), rolling_hashes(units, self.length - 7), offsets


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_id`` (a null id is the largest) and ``_key``, a hash that tells texts of one id apart."""
    return docs.withColumns({"_id": F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)), "_key": F.xxhash64(text_col)})


def run_table(texts: DataFrame, unit: Unit) -> DataFrame:
    """All runs of the texts (``_id``, ``_key``, ``text``), stored."""

    def find(batches):
        for batch in batches:
            for i, j, data, offsets in text_blocks(batch):
                grams, windows, bounds = unit.hashes(data, offsets)
                doc, at, n, anchor, content, twice = runs(grams, windows, bounds, unit.length)
                rows = batch.slice(i, j - i).select(["_id", "_key"]).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *map(pa.array, ((at - bounds[doc]).astype(np.int32), n.astype(np.int32), anchor, content, twice))],
                    ["_id", "_key", "at", "n", "anchor", "content", "twice"],
                )

    found = texts.mapInArrow(find, "_id long, _key long, at int, n int, anchor long, content long, twice boolean")
    return stored(found, "runs")



def window_hashes(texts: DataFrame, unit: Unit) -> DataFrame:
    """Place and hash of each window in the ``runs`` (array of ``at``, ``n``) of each text."""

    def single(batches):
        for batch in batches:
            runs_of = batch.column("runs")
            for i, j, data, offsets in text_blocks(batch):
                _, hashes, bounds = unit.hashes(data, offsets)
                part = runs_of.slice(i, j - i)
                flat = part.flatten()
                doc = np.repeat(np.arange(j - i), np.asarray(part.value_lengths()))
                at, n = flat.field("at").to_numpy(), flat.field("n").to_numpy()
                place = np.repeat(at, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                doc = np.repeat(doc, n)
                rows = batch.slice(i, j - i).select(["_id", "_key"]).take(pa.array(doc))
                found = hashes[bounds[doc] + place].view(np.int64)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(place.astype(np.int32)), pa.array(found)], ["_id", "_key", "at", "hash"])

    return texts.mapInArrow(single, "_id long, _key long, at int, hash long")


def merged(at: np.ndarray, n: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal intervals that runs of windows cover among ``size`` units."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + n - 1 + length, -1)
    turn = np.diff(np.concatenate([[0], np.cumsum(depth[:-1]) > 0, [0]]).astype(np.int8))
    return np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
