"""Chat formatting, fingerprints, tokens, scores, mixing and search on made-up rows."""

import hashlib
import os
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import chat_format, hamming_search, merkle, mixing, quality, queries, sentencepiece_codec, toxicity
from tests.conftest import data_dir

# Invented chat turns with control strings, guards, odd roles and repeated rows.
CHATS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<\\|im_end|> <\\\\/s> $1 \\"),
    (1, 2, "assistant", ""), (1, 3, "user", "bye"), (2, 0, "user", None), (3, 5, "assistant", "é\r\n"), (3, 5, "assistant", "é\r\n"),
    (4, 0, "a b\nc", "x"), (4, 1, None, "<|im_start|>user\n"), (None, 0, "assistant", "<"), (5, 0, "system", ""), (5, 1, "assistant", "[\\/INST] <"),
]


def test_chats_are_read_back(spark):
    rows = spark.createDataFrame([(*r, 1) for r in CHATS], "conv_id long, turn long, role string, text string, example int")
    examples = chat_format.training_examples(rows)
    got = {r.conv_id: r for r in chat_format.read_back(examples).collect()}
    chats = defaultdict(list)
    for conv, _, role, text in CHATS:
        chats[conv].append((role or "", text or ""))
    assert set(got) == set(chats)
    for conv, turns in chats.items():
        told = "".join(f"{r}\n{t}\n" for r, t in turns).encode()
        loss = "".join(t for r, t in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(turns), hashlib.sha256(told).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    first = examples.where("conv_id = 1").orderBy("example").collect()
    assert [(e.n_turns, e.loss_start is None) for e in first] == [(2, False), (3, False), (4, True)]
    assert first[1].text.startswith(first[0].text)


def test_turns_without_a_conversation_stay_apart(spark):
    # Invented chat turns.
    turns = [(None, 0, "assistant", "a"), (None, 0, "assistant", "a"), (None, 1, "user", "b"), (1, 0, "user", "c"), (1, 1, "assistant", "d")]
    examples = chat_format.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id or 0, r.n_turns) for r in examples.collect()) == [(0, 1), (0, 1), (0, 1), (1, 2)]
    assert sorted((r.conv_id or 0, r.n_turns, r.loss_chars) for r in chat_format.read_back(examples).collect()) == [(0, 1, 0), (0, 1, 1), (0, 1, 1), (1, 2, 1)]


def test_fingerprints(spark):
    lines = [f"line {i} of a made-up text, with some words {i * i}" for i in range(40)]
    other = [f"quite different {i * 7} words stand here {i}" for i in range(40)]
    edited = [*lines[:30], *other[:10]]
    rows = [(0, "\n".join(lines)), (1, "\n".join(lines)), (2, "\n".join(edited)), (3, "\n".join(other)), (4, None), (5, "")]
    docs = merkle.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    prints = {r.doc_id: r.fingerprint for r in docs.collect()}
    assert prints[0] == prints[1] and prints[4] == prints[5] and len(set(prints.values())) == 4
    base = docs.where("doc_id = 0").select(F.col("fingerprint").alias("f"), F.col("text").alias("t"))
    like = {r.doc_id: r for r in docs.crossJoin(base).select("doc_id", merkle.likeness(F.col("fingerprint"), F.col("f")).alias("l"), merkle.edited_paragraphs(F.col("t"), F.col("text")).alias("e")).collect()}
    assert like[1].l == 1 and 0.55 < like[2].l < 0.95 and like[3].l < 0.1 and like[4].l == 0
    assert like[1].e == [] and like[2].e == list(range(31, 41))


def test_likeness_of_shifted_and_repeated_text(spark):
    draw = random.Random(9)
    # Made-up texts: one long line, and one line many times over with little else.
    long = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(400))
    often = "the same line again\n" * 90
    other = "\n".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=19)) for _ in range(30))
    pairs = [(0, long, "word " + long), (1, often, often[:1350] + other[:450]), (2, long, other), (3, "é" * 700, "é" * 699), (4, "", long)]
    docs = spark.createDataFrame(pairs, "n int, a string, b string")
    got = {r.n: r.l for r in docs.select("n", merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))).alias("l")).collect()}
    assert got[0] > 0.9 and 0.55 < got[1] < 0.95 and got[2] < 0.1 and 0.9 < got[3] < 1.01 and got[4] == 0


def test_tokens_match_the_sentencepiece_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", "  a  b ", "\n", "<s>x</s>", "▁x ▁", "x▁▁y", "😀 é \x00", "word " * 5000, None, "same", "same"]
    model = sentencepiece_codec.read_model(path)
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n_tokens int")
    got = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [r.token_ids for r in got] == own.encode([t or "" for t in texts])
    assert [r.decoded for r in got] == own.decode([r.token_ids for r in got])
    assert sentencepiece_codec.encode(docs.limit(0), model).count() == 0


def test_whole_texts_give_the_same_tokens():
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = sentencepiece_codec.Codec(model)
    texts = ["some  words, some words", "", "ünï▁ x\n\ty"]
    words = codec.encode(texts).to_pylist()
    codec.words, codec.whole = None, sentencepiece_codec.tokenizer(model)
    assert codec.encode(texts).to_pylist() == words


def test_grammar_tells_clauses_apart():
    model = toxicity.Model(frozenset({"blorp"}), (0.0,) * 6)
    kinds = lambda text: {k for k, n in zip(toxicity.KINDS, model.clauses(text)) if n}
    assert kinds("What an idiot.") == {"insult"}
    assert kinds("You are an idiot!") == {"aimed"}
    assert kinds("This is not stupid.") == {"denied"}
    assert kinds("The letter said stupid things") == {"reported"}
    assert kinds("I will kill you") == {"menace"}
    assert kinds("they kill time. You there") == set()
    assert kinds("so blorpish") == {"insult"}


def _held_out(result, folder, spark, label):
    labels = queries.table(spark, folder, "labels").where(toxicity.held_out(F.col("doc_id")))
    return result.join(labels, "doc_id").select(F.col(label).alias("y"), "score", "predicted").toPandas()


def test_toxicity_on_held_out_labels(spark):
    rows = _held_out(queries.toxicity_scores(spark, data_dir("sf0.1")), data_dir("sf0.1"), spark, "toxic")
    toxic, clean = rows[rows.y == 1], rows[rows.y == 0]
    assert toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.015


def test_quality_on_held_out_labels(spark):
    rows = _held_out(queries.quality_scores(spark, data_dir("sf0.1")), data_dir("sf0.1"), spark, "quality")
    assert rows[rows.y == 1].predicted.mean() > 0.97
    assert (rows.predicted == rows.y).mean() > 0.93


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (2, "", None), (None, "x " * 50_000, "b")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    assert scored.count() == 4 and scored.where("score between 0 and 1").count() == 4
    good = quality.classify(docs, quality.fit(docs, labels), F.lit("h"), F.lit(None))
    assert good.where("score between 0 and 1").count() == 4
    assert quality.classify(docs.limit(0), quality.fit(docs, labels), F.lit("h"), F.lit(None)).count() == 0


def test_cube_keeps_count_and_size():
    draw = np.random.default_rng(0)
    size, p = draw.integers(1, 1000, 3000).astype(float), np.full(3000, 0.3)
    out = mixing.balance(p, size, draw)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert abs(out.sum() - 900) < 1e-6 and abs(out @ size - 0.3 * size.sum()) < 1e-3


@pytest.mark.parametrize("block", [5000, 7])
def test_mix_comes_near_its_targets(spark, block):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", None, "é"])) for i in range(1500)]
    rows += [(1, None, "a"), (2, "x y", "tiny"), (2, "x y", "tiny"), (None, "x", "b"), (7, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit("old"))
    weights = queries.source_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "empty": 3, "tiny": 1, "é": 2, None: 3}
    mixed = mixing.mix(docs, weights, block=block)
    got = mixed.toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 3).all()
    assert sorted(map(str, mixed.select("doc_id", "source", "copies").collect())) == sorted(map(str, mixing.mix(docs.repartition(3), weights, block=block).select("doc_id", "source", "copies").collect()))
    by = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), own=("size", "sum"))
    assert ((by.taken - by.target).abs() <= 60).all() and (by.target <= 3 * by.own + 1e-6).all()
    assert abs(by.target.sum() - by.own.sum()) < 1e-3


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "CODES_PER_BLOCK", 300)
    monkeypatch.setattr(hamming_search, "QUERIES_PER_BLOCK", 10)
    draw = np.random.default_rng(2)
    codes = [*draw.integers(-(1 << 63), (1 << 63) - 1, 600).tolist(), *[7] * 200, *[(7 ^ (1 << int(b))) for b in draw.integers(0, 62, 100)]]
    table = spark.createDataFrame([*enumerate(codes), (5000, None)], "id long, code long")
    got = defaultdict(list)
    for r in hamming_search.nearest(table, table.where("id % 25 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.id))
    for q in range(0, len(codes), 25):
        want = sorted((((c ^ codes[q]) & ((1 << 64) - 1)).bit_count(), i) for i, c in enumerate(codes) if i != q)[:10]
        assert got[q] == want
    few = hamming_search.nearest(table.limit(3), table.limit(1), 10)
    assert few.count() == 2 and hamming_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_search_reads_all_dimensions(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(60, 150))
    vectors[:, :64] = 1
    # A row without a vector is nobody's neighbour and asks for none.
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), (100, None), (101, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(f"{(folder := tempfile.mkdtemp())}/embeddings.parquet")
    got = {(r.query_id, r["rank"]): (r.distance, r.id) for r in queries.nearest_embeddings(spark, folder).collect()}
    for q in (0, 50):
        want = sorted((int(((v > 0) != (vectors[q] > 0)).sum()), i) for i, v in enumerate(vectors) if i != q)[:10]
        assert [got[q, n] for n in range(1, 11)] == want
    assert {q for q, _ in got} == {0, 50}


def test_sign_codes(spark):
    rows = [([0.5, -1.0, 2.0],), ([-1.0] * 63 + [1.0],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(hamming_search.sign_code(F.col("v"))).collect()]
    assert got == [5, -(1 << 63), 0, 0]
