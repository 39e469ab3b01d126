"""Removal of repeated passages and strings, and near-duplicate groups, against brute force.

All texts are made up for the tests.
"""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shopfloor.llm import simhash_dedup, substring_dedup, suffix_dedup, windows

ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "é" * 700), (905, "ab " * 900), (906, "ab " * 900), (907, "a b \x1c c")]


def texts(seed: int) -> list[tuple]:
    """Passages that overlap, repeat and differ by single words."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 6))) for _ in range(400)]
    pool = [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(12)]
    rows = [(i, draw.choice([" ", "\n"]).join(draw.choices([*pool, *words], k=draw.randint(0, 9)))) for i in range(120)]
    return [*rows, *ODD, (907, "a b \x1c c"), (None, pool[0])]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, removed string").repartition(5)


def test_repeated_passages_match_brute_force(spark):
    rows, length = texts(1), 12
    got = substring_dedup.remove_repeated_passages(frame(spark, rows), length).collect()
    first = {}
    cut = [(i if i is not None else 1 << 62, i, (t or "").encode().split()) for i, t in rows]
    for i, _, w in cut:
        for a in range(len(w) - length + 1):
            key = tuple(w[a : a + length])
            first[key] = min(i, first.get(key, i))
    want = []
    for i, own, w in cut:
        gone = {b for a in range(len(w) - length + 1) if first[tuple(w[a : a + length])] < i for b in range(a, a + length)}
        want.append((own, len(w), len(gone), b" ".join(x for b, x in enumerate(w) if b not in gone).decode()))
    assert sum(w[2] for w in want) > 500
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == Counter(want)


@pytest.mark.parametrize("segments", [1000, 1])
def test_repeated_strings_match_brute_force(spark, segments, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GRAM", 20)
    monkeypatch.setattr(suffix_dedup.repeated_byte_runs, "__defaults__", (segments,))
    rows, length = texts(2), 50
    got = suffix_dedup.remove_repeated_strings(frame(spark, rows), length).collect()
    data = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(d[a : a + length] for _, d in data for a in range(len(d) - length + 1))
    want = []
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for a in range(len(d) - length + 1):
            if times[d[a : a + length]] > 1:
                gone[a : a + length] = True
        spans = int(np.diff(np.concatenate([[0], gone, [0]]).astype(int)).clip(0).sum())
        want.append((i, len(d), int(gone.sum()), spans, bytes(np.frombuffer(d, np.uint8)[~gone])))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept_bytes)) for r in got) == Counter(want)


def test_strings_that_repeat_only_within_themselves(spark):
    draw = random.Random(6)
    # Lines of one sign, each across a multiple of 65,536 bytes and with another part of it before that.
    text, want = "", []
    for k, (sign, before) in enumerate([("=", 120), ("-", 170), ("*", 230)], 1):
        text += "".join(draw.choices("abcdefghijklmnop", k=k * 65_536 - before - len(text)))
        want.append((len(text), len(text) + 500))
        text += sign * 500
    text += "".join(draw.choices("abcdefghijklmnop", k=1000))
    got = suffix_dedup.remove_repeated_strings(frame(spark, [(1, text)]), 400).first()
    assert [(r.start, r.end) for r in got.removed] == want


def test_suffix_order_and_repeats():
    draw = np.random.default_rng(3)
    for _ in range(100):
        text = draw.integers(97, 97 + draw.integers(1, 4), draw.integers(1, 200)).astype(np.uint8)
        text[draw.random(len(text)) < 0.03] = suffix_dedup.END
        data = bytes(text) + b"\xff"
        text = np.frombuffer(data, np.uint8)
        assert suffix_dedup.suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        n = int(draw.integers(1, 12))
        found, times = suffix_dedup.repeated_starts(text, n), Counter(data[i : i + n] for i in range(len(data) - n + 1))
        assert all(found[i] == (times[data[i : i + n]] > 1) for i in range(len(data) - n + 1) if b"\xff" not in data[i : i + n])


def simhash(text: str | None, k: int = 3) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("posting", [40, 2])
def test_near_duplicate_groups_match_all_pairs(spark, posting):
    draw = random.Random(5)
    rows = texts(4)
    base = [draw.choice("abcdefgh") * draw.randint(1, 5) for _ in range(600)]
    for i in range(60):
        copy = list(base)
        copy[draw.randrange(600)] = f"W{i % 20}"
        rows.append((1000 + i, " ".join(copy)))
    got = simhash_dedup.near_duplicate_groups(frame(spark, rows), posting=posting).collect()
    prints = [simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group))
    assert len(set(prints[-60:])) > 5
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == want


def test_empty_tables(spark):
    none = frame(spark, [(1, "a")]).limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert suffix_dedup.remove_repeated_strings(none).count() == 0
    assert simhash_dedup.near_duplicate_groups(none).count() == 0


def test_memory_of_a_task_does_not_follow_its_batch():
    # Made-up texts of 1 kB, 4 MB of them in one batch.
    draw = random.Random(5)
    texts = pa.array(["".join(draw.choices("abcdefgh ", k=1000)) for _ in range(4000)])
    unit = windows.Bytes(400, 150)
    tracemalloc.start()
    for _, _, data, offsets in windows.text_blocks(pa.record_batch({"text": texts})):
        grams, hashes, bounds = unit.hashes(data, offsets)
        windows.runs(grams, hashes, bounds, unit.length)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 48 << 20
