"""MinHash near-duplicate groups over bottom-k sketches from one hash function.

A text is the set of the hashes of its word shingles.  All sets are sorted in one
order: by hash, but with the values that many texts share after all others, the
most frequent last.  All values of all sets are counted for that: in a group of near
copies most values are frequent, and the few others must come first.
The sketch of a set is its lowest values in that order.  With a similarity of at
least s percent, two sets of n values share all but (100 - s) percent of them, so
their sketches of ``n * (100 - s) // 100 + 1`` values have one in common.  Inverted
lists of the retained values therefore find every pair.  The first value that two
sets share has all others behind it in both, so a pair is listed only where enough
values are left behind the shared one.

What two sketches share bounds the overlap of their sets, which drops most pairs,
and halves of all their hashes drop more; the exact similarity of the full sets
decides about the others.

Pairs would grow with the square of a list.  In a crowded list each set first
meets one hub: the set that has most in common with others, as the original of many
edited copies does.  Then only sets that are not yet linked to most of the list meet
the others, which leaves the groups as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import windows
from shopfloor.operators.components import connected_components
from shopfloor.session import stored

#: Sets in a list whose pairs are compared at once; sets of longer lists meet a hub first.
LIST = 4
#: How often a value occurs before it counts as frequent.
OFTEN = 8
#: Values that one group counts, about, as a power of two.
COUNTED_BITS = 18
#: Sets to compare up to which their digests, of 32 bytes each, are sent to all tasks.
FEW_SETS = 500_000
#: Values that come last in the order, at most: the most frequent ones.  They decide how long lists get, not what is found.
FREQUENT = 200_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, end to end, and the number of each text's."""
    data = _LOWER[data]
    starts, ends, bounds = windows.words(data, offsets)
    units = windows.word_units(data, starts, ends)
    n_words = np.diff(bounds)
    n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(n)), n)
    first = bounds[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    hashes = windows.span_hashes(units, first, np.minimum(first + shingle, bounds[doc + 1])).view(np.int64)
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(doc[new], minlength=len(n))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _lowest(values: np.ndarray, n: np.ndarray, size: np.ndarray, late: np.ndarray) -> pa.ListArray:
    """The first ``size`` values of each set of ``n``, in ascending order of ``late``, then by hash."""
    doc = np.repeat(np.arange(len(n)), n)
    values = values[np.lexsort((late, doc))]  # stable, so hashes stay in order
    size = np.minimum(size, n)
    return _lists(values[np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) < size[doc]], size)


#: Tells sets apart: two sums over their hashes, and their size.
_DIGEST = ["d1", "d2", "n"]


def _shingled(docs: DataFrame, shingle: int, name: str, kind: str, make) -> DataFrame:
    """``id``, the set's digest and a column ``name`` that ``make`` derives from the hashes and the size of each set."""

    def find(batches):
        for batch in batches:
            for i, j, data, offsets in windows.text_blocks(batch):
                values, n = shingle_sets(data, offsets, shingle)
                ends = np.concatenate([[0], np.cumsum(n)])
                sums = [np.concatenate([[0], np.cumsum(windows.mix(values.view(np.uint64) ^ np.uint64(salt)))]).astype(np.uint64) for salt in (0x5851F42D, 0x14057B7E)]
                digest = [pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), *digest, pa.array(n), make(values, n)], ["id", *_DIGEST, name])

    return docs.mapInArrow(find, f"id long, d1 long, d2 long, n long, {name} {kind}")


def _retained(n: np.ndarray, percent: int) -> np.ndarray:
    """The size of a sketch of ``n`` values."""
    return np.where(n > 0, n * (100 - percent) // 100 + 1, 0)


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> 32).astype(np.int32)


def frequent_buckets(sets: DataFrame, more_than: int = OFTEN, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur over ``more_than`` times in all ``buckets`` of ``sets``, and the number of bits of each one's count.

    Up to ``most`` of the most frequent, in ascending order.
    """
    # Equal buckets meet in one group; groups get more numerous with the input, not larger.
    groups = ((sets.agg(F.sum("n")).first()[0] or 0) >> COUNTED_BITS).bit_length()

    def deal(batches):
        for batch in batches:
            found = np.sort(batch.column("buckets").flatten().to_numpy())
            part = (found.astype(np.int64) + (1 << 31)) >> (32 - groups)
            begin = np.flatnonzero(np.diff(part, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(part[begin].astype(np.int32)), _lists(found, np.diff(np.append(begin, len(found))))], ["part", "buckets"])

    def count(rows: pa.Table) -> pa.Table:
        found, times = np.unique(rows.column("buckets").combine_chunks().flatten().to_numpy(), return_counts=True)
        often = times > more_than
        return pa.table({"bucket": found[often], "times": times[often]})

    dealt = sets.select("buckets").mapInArrow(deal, "part int, buckets array<int>")
    counts = stored(dealt.groupBy("part").applyInArrow(count, "bucket int, times long"), "frequent-values")
    # The least number of bits of a count that leaves few enough.
    counts = counts.select("bucket", F.length(F.bin("times")).alias("bits"))
    by_bits = {r.bits: r.n for r in counts.groupBy("bits").agg(F.count("*").alias("n")).collect()}
    least, total = 65, 0
    for size in sorted(by_bits, reverse=True):
        total += by_bits[size]
        if total > most:
            break
        least = size
    found = counts.where(F.col("bits") >= least).toPandas().sort_values("bucket")
    return found.bucket.to_numpy(np.int32), found.bits.to_numpy(np.int8)


def _verified(pairs: DataFrame, levels: list, percent: int) -> DataFrame:
    """The pairs of rows (``a``, ``b``) whose full sets are similar enough.

    ``levels`` are functions that give the sets of rows: first their sketches, then
    halves of all their hashes, at last all.
    """
    for held in levels:
        sets = held(pairs.select(F.col("a").alias("row")).unionByName(pairs.select(F.col("b").alias("row"))).distinct())
        of = lambda s: sets.select(F.col("row").alias(s), F.col("n").alias(f"n_{s}"), F.col("set").alias(f"set_{s}"))
        both = pairs.join(of("a"), "a").join(of("b"), "b")
        # A value that both sets have is in both parts, or beyond the end of the part that ends first.
        # Values of one set that fell into one bucket count as shared, to be safe.
        beyond = F.greatest(*[F.col(f"n_{s}") - F.size(F.array_distinct(f"set_{s}")) for s in "ab"])
        most = F.size(F.array_intersect("set_a", "set_b")) + beyond
        pairs = stored(both.where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "near-pairs")
    return pairs


def _links(postings: DataFrame, levels: list, percent: int, most: int) -> DataFrame:
    """Links between rows that join all similar sets into their groups.

    ``postings`` has each value of a row's sketch with its place ``at`` in the order.
    """
    lists = stored(postings.groupBy("value").agg(F.count("*").alias("members")).where("members > 1"), "lists")
    postings = stored(postings.join(lists, "value"), "shared-values")
    sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    # Values from the shared one on; true at the first value that two similar sets share.
    enough = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    side = lambda t, s, *more: t.select("value", F.col("row").alias(s), F.col("n").alias(f"n_{s}"), F.col("at").alias(f"at_{s}"), *more)

    few = postings.where(F.col("members") <= most)
    pairs = side(few, "a").join(side(few, "b"), "value").where("a < b").where(enough).select("a", "b")
    common = postings.groupBy("row").agg((F.sum("members") / F.first("n")).alias("common"))
    crowded = postings.where(F.col("members") > most)
    hubs = crowded.join(common, "row").groupBy("value").agg(F.max_by(F.struct("row", "n"), F.struct("common", "row")).alias("hub"))
    crowded = stored(crowded.drop("members").join(hubs, "value"), "crowded-lists")
    to_hub = crowded.select(F.least("row", "hub.row").alias("a"), F.greatest("row", "hub.row").alias("b"), F.col("n").alias("n_a"), F.col("hub.n").alias("n_b"))
    to_hub = to_hub.where("a < b").where(sized).select("a", "b")
    links = _verified(stored(pairs.unionByName(to_hub).distinct(), "pairs"), levels, percent)
    if crowded.isEmpty():
        return links

    parts = connected_components(links, "a", "b").withColumnRenamed("node", "row")
    crowded = stored(crowded.drop("hub").join(parts, "row", "left").withColumn("part", F.coalesce("component", "row")), "crowded-parts")
    main = crowded.groupBy("value", "part").agg(F.count("*").alias("size")).groupBy("value").agg(F.max_by("part", "size").alias("main"), F.count("*").alias("parts"))
    members = crowded.join(main.where("parts > 1"), "value")
    strays = side(members.where("part != main"), "a", F.col("part").alias("part_a"))
    others = side(members, "b", F.col("part").alias("part_b"), "main")
    left = strays.join(others, "value").where("part_a != part_b and (part_b = main or a < b)").where(enough)
    left = stored(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "stray-pairs")
    return links.unionByName(_verified(left, levels, percent))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80, crowded: int = LIST
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A document is the set of its distinct shingles of ``shingle`` words, with ASCII
    letters in lower case and words between ASCII white space; a text with fewer
    words is one shingle.  Two documents are linked if they share ``percent``
    percent of all shingles of the two, and ``component_id`` is the smallest id that
    links lead to, the document's own included.  ``kept`` marks the rows with that id.

    A null text or one without words has no shingles and no links.  Rows with a null
    id link like others; their group has a null ``component_id`` only if no row of it
    has an id.  Repeated rows stay, one result each.  Other columns are left out.
    ``crowded`` is the length from which inverted lists are treated as crowded; it
    does not change the result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keys = stored(_shingled(texts, shingle, "buckets", "array<int>", lambda values, n: _lists(_bucket(values), n)), "buckets-of-sets")
    frequent, bits = frequent_buckets(keys)

    def sketch(values: np.ndarray, n: np.ndarray) -> pa.Array:
        late = np.zeros(len(values), np.int8)
        if len(frequent):
            own = _bucket(values)
            at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
            late = np.where(frequent[at] == own, bits[at], 0)
        return _lowest(values, n, _retained(n, percent), late)

    # Equal sets are compared once.
    kinds = _shingled(texts, shingle, "sketch", "array<long>", sketch).where("n > 0").groupBy(*_DIGEST).agg(F.min("id").alias("least"), F.first("sketch").alias("sketch"))
    kinds = stored(kinds.withColumn("row", F.monotonically_increasing_id()), "sketches")

    def values(source: DataFrame, column: str):
        """The values that ``source`` has of the sets of given rows."""

        def held(rows: DataFrame) -> DataFrame:
            wanted = stored(kinds.select(*_DIGEST, "row").join(rows, "row"), "compared-sets")
            found = source.drop("id").join(F.broadcast(wanted) if wanted.count() <= FEW_SETS else wanted, _DIGEST)
            return stored(found.groupBy("row", "n").agg(F.first(column).alias("set")), "values-of-sets")

        return held

    levels = [lambda rows: kinds.select("row", "n", F.col("sketch").alias("set")), values(keys, "buckets"), values(_shingled(texts, shingle, "set", "array<long>", _lists), "set")]
    links = _links(kinds.select(F.posexplode("sketch").alias("at", "value"), "row", "n"), levels, percent, crowded)
    parts = connected_components(links, "a", "b").withColumnRenamed("node", "row")
    named = kinds.select(*_DIGEST, "row", "least").join(parts, "row", "left").withColumn("part", F.coalesce("component", "row"))
    named = stored(named.drop("row", "component"), "set-groups")
    least = named.groupBy("part").agg(F.min("least").alias("component_id"))
    out = keys.drop("buckets").join(named.join(least, "part").select(*_DIGEST, "component_id"), _DIGEST, "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
