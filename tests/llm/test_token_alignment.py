"""Alignment of two tokenizers' tokens, against the tokenizers' own libraries and brute force."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopfloor.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    with open(BYTE_LEVEL, encoding="utf-8") as a, open(PIECES, "rb") as b:
        return a.read(), b.read()


def spans(lengths):
    at, out = 0, []
    for n in lengths:
        out.append((at, at + n))
        at += n
    return out


def brute_force(texts):
    """Per text: both sides' ids, groups and links, from the byte range of each token."""
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    out = []
    for text in texts:
        if not text or "▁" in text:  # B would read the mark as a space
            out.append(([], [], "", []))
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        at = spans(len(a.id_to_token(i)) for i in ids[0]), spans(1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids[1])
        ends = sorted({e for _, e in at[0]} & {e for _, e in at[1]})
        groups = [[[i for i, (s, e) in zip(ids[k], at[k]) if begin <= s and e <= end] for k in (0, 1)] for begin, end in zip([0, *ends], ends)]
        links = [(i, j) for i, (s, e) in zip(ids[0], at[0]) for j, (t, f) in zip(ids[1], at[1]) if s < f and t < e]
        out.append((*ids, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links))
    return out


def made_up():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzéßñ'", k=draw.randint(1, 9))) for _ in range(150)]
    texts = [draw.choice([" ", "  ", "\n", " \n "]).join(draw.choices([*words, "the", "of", "and", "😀", "123", "don't"], k=draw.randint(1, 50))) for _ in range(60)]
    # Invented texts with control strings, the mark of B, white space at the ends and repeats.
    odd = ["", None, " ", "\n", "  x  ", "<s>a</s> <|endoftext|>", "a ▁ b", "▁", "<0x41>", "\x00\x1c\x85", "aaaaaaaa", "AAAA AAAA", "aaaaaaaa", "　x"]
    return [*texts, *odd]


@pytest.mark.parametrize("known", [1 << 18, 5])
def test_alignment_matches_brute_force(spark, files, known):
    texts = made_up()
    want = brute_force(texts)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    aligned = token_alignment.align(docs, *files)
    got = {r.doc_id: r for r in token_alignment.rate_links(aligned, *files, known=known).collect()}
    times = Counter(link for *_, links in want for link in links)
    most = Counter()
    for (_, j), n in times.items():
        most[j] = max(most[j], n)
    for i, (a, b, groups, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (len(a), len(b), groups, len(links)), texts[i]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(times[k] == most[k[1]] for k in links), sum(times[k] for k in links)), texts[i]


def test_very_long_texts(files):
    both = token_alignment.aligner(*files)
    texts = [" " * 300_000, "x" * 300_000, "\n" * 200_000 + "x"]
    got = both.align(texts)
    a = Tokenizer.from_file(BYTE_LEVEL)
    assert got.column("n_a").to_pylist() == [len(a.encode(" " + t, add_special_tokens=False).ids) for t in texts]


def test_no_texts(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.rate_links(token_alignment.align(empty, *files), *files).collect() == []
