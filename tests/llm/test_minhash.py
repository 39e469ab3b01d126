"""Near-duplicate groups of shingle sets, against brute force.  All texts are made up."""

import random
from collections import defaultdict

import pytest

from shopfloor.llm import minhash_dedup

SPACE = " \t\n\v\f\r"


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in SPACE:
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w]


def brute_force(rows, shingle, percent):
    """Set size and smallest reachable id of each row; a null id comes after all others."""
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        ids[g].append(i)
    least = {g: min((i for i in own if i is not None), default=None) for g, own in ids.items()}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def made_up(seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeéF", k=draw.randint(1, 5)))
    common = " ".join(word() for _ in range(25))  # a passage that many texts share
    rows = []
    for base in range(9):
        text = [word() for _ in range(draw.randint(3, 90))]
        for _ in range(draw.choice([1, 3, 15])):
            copy = list(text)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join([*copy, common] if draw.random() < 0.5 else copy))
    odd = [None, "", " \n", "one", "ONE", "a b c d", "a b c d e", "A\tb c d e", "x " * 3000, "x " * 40, "\x1c \x85"]
    return [*enumerate([*rows, *odd]), (None, rows[0]), (None, "alone here"), (3, rows[3]), (3, "another text under the same id")]


@pytest.mark.parametrize("seed,crowded", [(1, 40), (2, 2), (3, 2)])
def test_groups_match_brute_force(spark, seed, crowded):
    rows = made_up(seed)
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(4)
    got = minhash_dedup.near_duplicate_groups(docs, shingle=5, percent=85, crowded=crowded).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows, 5, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chain_of_near_copies_in_a_crowded_list(spark):
    # Each made-up text differs from the next by one word, so only neighbours are linked.
    words = [f"w{i}" for i in range(160)]
    rows = [(i, " ".join([f"v{j}" if j // 2 < i else w for j, w in enumerate(words)])) for i in range(60)]
    got = minhash_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85, crowded=3)
    assert {r.component_id for r in got.collect()} == {i for _, _, i in brute_force(rows, 5, 85)}


def test_no_documents(spark):
    assert minhash_dedup.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pairs_with_too_few_values_left_are_not_listed(spark):
    # Two pairs of sets of 100 values: one shares its value at place 5, the other at place 12.
    postings = [(1, 100, 5, 7), (2, 100, 5, 7), (3, 100, 12, 8), (4, 100, 12, 8)]
    postings = spark.createDataFrame(postings, "row long, n long, at int, value long")
    assert [tuple(r) for r in minhash_dedup._links(postings, [], percent=85, most=4).collect()] == [(1, 2)]


def test_pairs_of_many_edited_copies_do_not_grow_with_their_square(spark, monkeypatch):
    # A made-up text and 150 copies with 1 to 30 new words each; only those with few are similar, mostly to the first text alone.
    draw = random.Random(4)
    text = [f"w{i}" for i in range(200)]
    rows = [(999, " ".join(text))]
    for i in range(150):
        new = set(draw.sample(range(200), 1 + i % 30))
        rows.append((i, " ".join(f"v{i}-{j}" if j in new else w for j, w in enumerate(text))))
    compared, verified = [], minhash_dedup._verified

    def counted(pairs, levels, percent):
        compared.append(pairs.count())
        return verified(pairs, levels, percent)

    monkeypatch.setattr(minhash_dedup, "_verified", counted)
    got = minhash_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows, 5, 85)
    assert sum(compared) < 3 * len(rows)
