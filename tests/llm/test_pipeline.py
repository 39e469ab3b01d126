"""Stages of the corpus pipeline.  All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark):
    draw = random.Random(8)
    a, b, c, d, e = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(5))
    # A null id alone, a null id beside an id, repeated rows with and without an id, and one id for two texts.
    rows = [(None, a), (None, b), (7, b), (3, c), (3, c), (3, c), (None, d), (None, d), (3, e)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.repartition(4), "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, a), (7, b), (3, c), (None, d), (3, e)])
    # No copy is left that the next stage would take for a repeated string.
    assert {r.text for r in corpus_pipeline.cut_repeated_strings(spark, kept, "").collect()} == {a, b, c, d, e}


def test_strings_are_cut_by_one_python_function_and_leave_whole_characters(spark):
    draw = random.Random(9)
    same = "".join(draw.choices("abcdefgh", k=500))
    # The last bytes of é and ĩ are equal, so the repeated string starts inside them.
    rows = [(1, "one é" + same), (2, "two ĩ" + same + "ß"), (3, "alone é"), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.cut_repeated_strings(spark, docs, "")
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {1: ("one ", 4), 2: ("two ß", 5), 3: ("alone é", 7), 4: (None, None)}
    # Each further function takes a process of its own beside every task.
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
