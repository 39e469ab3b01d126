"""Document fingerprints from a Merkle tree over pieces, paragraphs and sections.

A line is a paragraph and eight paragraphs are a section.  The leaves are pieces
of a paragraph that end where its bytes say so, so that an edit changes the pieces
around it and no others.  Each node hashes the nodes below it, up to the root, so
equal roots mean equal texts, and differing branches lead to an edit.  The
smallest leaf hashes of a text, repeated leaves counted, make a sketch of fixed
size that tells how much two texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION = 8
#: A piece in hex digits.  It ends after two bytes whose low digits are in these sets, which
#: hold common letters of any script, or after 16 bytes.
PIECE = "(?:..){1,14}?.[1459DE].[048C]|(?:..){1,16}"
SKETCH = 64


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def leaves(text: Column) -> Column:
    """For each paragraph, the hashes of its pieces."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.transform(lines, lambda p: F.transform(F.regexp_extract_all(F.hex(p), F.lit(PIECE), F.lit(0)), lambda x: F.xxhash64(x)))


def paragraph_nodes(text: Column) -> Column:
    return F.transform(leaves(text), lambda p: F.xxhash64(p))


def section_nodes(paragraphs: Column) -> Column:
    def nodes(p: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(p), F.lit(SECTION)), lambda i: F.xxhash64(F.slice(p, i, SECTION)))

    return _with(paragraphs, nodes)


def counted(hashes: Column) -> Column:
    """A hash for each of ``hashes`` and its number among its equals, so that repeated ones differ."""

    def number(h: Column) -> Column:
        starts = F.filter(F.transform(h, lambda x, i: F.when((i == 0) | (x != F.get(h, i - 1)), i)), lambda i: i.isNotNull())
        return _with(starts, lambda s: F.flatten(F.transform(s, lambda at, k: each(h, at, F.coalesce(F.get(s, k + 1), F.size(h)) - at))))

    def each(h: Column, at: Column, n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.get(h, at), i))

    return _with(F.sort_array(hashes), number)


def fingerprint(text: Column) -> Column:
    """The root as 16 hex digits, then the sketch: the smallest leaf hashes in order, 8 digits each."""

    def of(tree: Column) -> Column:
        root = F.xxhash64(section_nodes(F.transform(tree, lambda p: F.xxhash64(p))))
        hashes = F.array_distinct(F.transform(counted(F.flatten(tree)), lambda x: F.shiftrightunsigned(x, 32)))
        sketch = F.transform(F.slice(F.sort_array(hashes), 1, SKETCH), lambda x: F.lpad(F.hex(x), 8, "0"))
        return F.lower(F.concat_ws(".", F.lpad(F.hex(root), 16, "0"), sketch))

    return _with(leaves(text), of)


def likeness(a: Column, b: Column) -> Column:
    """How much of their texts two fingerprints share, from 0 to 1; 1 for equal roots.

    The share of common leaves among the smallest of both sketches estimates the
    common part of all leaves.
    """
    one, two = (F.slice(F.split(x, r"\."), 2, SKETCH) for x in (a, b))
    least = F.slice(F.array_sort(F.array_union(one, two)), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect(least, one), two))
    share = common / F.greatest(F.size(least), F.lit(1))
    return F.when(F.substring(a, 1, 16) == F.substring(b, 1, 16), 1.0).otherwise(2 * share / (1 + share))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Numbers, from 1, of the paragraphs of ``new`` that differ from those at their place in ``old``.

    Only sections whose nodes differ are looked into.
    """
    before, after = paragraph_nodes(old), paragraph_nodes(new)
    was, now = section_nodes(before), section_nodes(after)
    changed = F.filter(F.sequence(F.lit(1), F.size(now)), lambda i: ~F.get(now, i - 1).eqNullSafe(F.get(was, i - 1)))
    places = F.flatten(F.transform(changed, lambda i: F.sequence((i - 1) * SECTION + 1, F.least(i * SECTION, F.size(after)))))
    return F.filter(places, lambda i: ~F.get(after, i - 1).eqNullSafe(F.get(before, i - 1)))


def fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint``.

    A null text counts as empty; repeated rows get equal fingerprints.  An input
    column named ``fingerprint`` is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))
