"""Toxicity scores from a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target, negation and speech.  Three small
transducers then read each clause in turn.  The first marks what a negation
denies, the second what is only reported speech, and the third finds threats and
insults with a target.  They are composed into one machine.  A document is scored
by the clauses in which the machine finds a pattern, each kind with a weight
fitted on labelled documents.

The lexicon starts from common words in four languages.  Word stems that
labelled toxic documents hold far more often than others join the insults.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import stored

#: Common words of each symbol, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid loser losers pathetic worthless disgusting scum trash clown dumb filthy vermin "
    "idioten dumm dummkopf abschaum wertlos trottel imbécile idiote stupide minable ordure idiota estúpido imbécil basura escoria",
    "threat": "kill hurt destroy shoot stab strangle töten umbringen verletzen tuer frapper détruire matar golpear destruir",
    "target": "you he she they him her them your du ihr sie dich euch tu vous toi il elle ils te tú usted ustedes ellos ella",
    "not": "not never no isn't aren't nicht kein keine nie pas jamais aucun nunca ningún jamás",
    "says": "said says wrote writes claimed quoted sagte schrieb behauptete dit écrit affirme dijo escribió afirmó",
}
KINDS = ("insult", "aimed", "denied", "reported", "menace")
#: Words after a negation that it covers.
SCOPE = 3
#: Lengths of the word stems that are learnt.
STEMS = range(4, 10)
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")

Arcs = dict  # (state, symbol) -> (next state, symbol); a symbol without an arc passes and keeps the state


def negation() -> Arcs:
    """Insults and threats within ``SCOPE`` words after a negation are denied."""
    arcs: Arcs = {(s, "not"): (SCOPE, "word") for s in range(SCOPE + 1)}
    for s in range(1, SCOPE + 1):
        arcs |= {(s, x): (s - 1, x) for x in ("word", "target", "says")}
        arcs |= {(s, "insult"): (s - 1, "denied"), (s, "threat"): (s - 1, "word")}
    return arcs


def reported_speech() -> Arcs:
    """Insults and threats after a verb of speech are reported."""
    return {(0, "says"): (1, "word"), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")}


def aim() -> Arcs:
    """An insult after a target is aimed; a threat followed by a target is a menace."""
    return {(0, "target"): (1, "word"), (1, "insult"): (1, "aimed"), (0, "threat"): (2, "word"), (1, "threat"): (2, "word"), (2, "target"): (1, "menace")}


def compose(first: Arcs, then: Arcs) -> Arcs:
    """One transducer that does what ``then`` does to the output of ``first``."""
    symbols = {s for arcs in (first, then) for key, to in arcs.items() for s in (key[1], to[1])} | set(WORDS) | {"word"}
    arcs, open_, seen = {}, [(0, 0)], {(0, 0)}
    names = {(0, 0): 0}
    while open_:
        a, b = state = open_.pop()
        for symbol in symbols:
            a2, middle = first.get((a, symbol), (a, symbol))
            b2, out = then.get((b, middle), (b, middle))
            if (a2, b2) not in seen:
                seen.add((a2, b2))
                names[a2, b2] = len(names)
                open_.append((a2, b2))
            arcs[names[state], symbol] = (names[a2, b2], out)
    return arcs


GRAMMAR = reduce(compose, (negation(), reported_speech(), aim()))


@dataclass(frozen=True)
class Model:
    """Learnt insult stems, and the weights of the kinds of clauses after a constant."""

    stems: frozenset[str]
    weights: tuple[float, ...]

    def symbol(self, word: str) -> str | None:
        known = _SYMBOLS.get(word)
        return known or ("insult" if any(word[:n] in self.stems for n in STEMS) else None)

    def clauses(self, text: str) -> np.ndarray:
        """Number of clauses in which each of ``KINDS`` is the last pattern found."""
        tokens = _TOKEN.findall(text.lower())
        symbols = {w: s for w in set(tokens) if (s := self.symbol(w))}
        found = dict.fromkeys(KINDS, 0)
        if not {"insult", "threat"} & set(symbols.values()):
            return np.zeros(len(KINDS))
        state, best = 0, None
        for word in [*tokens, "."]:
            if word in _ENDS:
                if best:
                    found[best] += 1
                state, best = 0, None
                continue
            state, out = GRAMMAR[state, symbols.get(word, "word")]
            best = out if out in found else best
        return np.array([found[k] for k in KINDS], float)

    def score(self, text: str) -> float:
        x = self.weights[0] + float(np.log1p(self.clauses(text)) @ np.array(self.weights[1:]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


_ENDS = frozenset(".!?;\n")
_SYMBOLS = {w: kind for kind, words in WORDS.items() for w in words.split()}


def _contexts(rows: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many contexts, that is after how many different words, each stem occurs.

    Copies of a document repeat its contexts and so add nothing.
    """

    def find(batches):
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                tokens = _TOKEN.findall((text or "").lower())
                for before, word in zip(["", *tokens], tokens):
                    found.update((word[:n], before) for n in STEMS if len(word) >= n and (among is None or word[:n] in among))
            stems, befores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(befores, pa.string())], ["stem", "before"])

    return rows.mapInArrow(find, "stem string, before string").distinct().groupBy("stem").count()


def learn_stems(labelled: DataFrame, evidence: float = 30.0, share: float = 0.97) -> frozenset[str]:
    """Stems that toxic documents hold far beyond chance.

    ``evidence`` is the least log-likelihood ratio, and ``share`` the least part of a
    stem's contexts that lie in toxic documents.
    """
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return frozenset()
    # Fewer contexts cannot reach the evidence.
    least = evidence / (2 * math.log(total / toxic))
    often = {r[0]: r[1] for r in _contexts(labelled.where("toxic = 1")).where(F.col("count") >= least).collect()}
    clean = {r[0]: r[1] for r in _contexts(labelled.where("toxic = 0"), frozenset(often)).collect()}
    found = []
    for stem, t in often.items():
        c = clean.get(stem, 0)
        part = t / (t + c)
        ratio = 2 * (t * math.log(part * total / toxic) + (c * math.log((1 - part) * total / (total - toxic)) if c else 0))
        if part >= share and ratio >= evidence:
            found.append(stem)
    return frozenset(found)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 2000) -> Model:
    """Learn stems and weights from labelled documents, at most ``most`` toxic and twice as many others.

    ``labels`` has ``toxic`` (0 or 1) by id.  Rows are chosen by a hash of their id,
    so that every run learns the same.
    """
    known = labels.where("toxic is not null").select(F.col(id_col), F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64(id_col), F.col(id_col)]
    picked = known.where("toxic = 1").orderBy(*order).limit(most).unionByName(known.where("toxic = 0").orderBy(*order).limit(2 * most))
    rows = stored(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(picked), id_col).select("text", "toxic"), "toxicity-sample")
    bare = Model(learn_stems(rows), (0.0,) * (1 + len(KINDS)))

    @F.arrow_udf("array<double>")
    def clauses(texts: pa.Array) -> pa.Array:
        return pa.array([bare.clauses(t or "").tolist() for t in texts.to_pylist()], pa.list_(pa.float64()))

    sample = rows.select(clauses("text"), "toxic").toPandas()
    x = np.log1p(np.array(sample.iloc[:, 0].tolist(), float).reshape(-1, len(KINDS)))
    return Model(bare.stems, _logistic(x, sample.toxic.to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression, constant first, drawn a little towards a prior.

    By the prior, a clause of any kind speaks for toxicity and no clause against it.
    """
    x = np.column_stack([np.ones(len(x)), x])
    prior = np.array([-3.0, 6.0, 7.0, 3.0, 3.0, 6.0])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * (w - prior)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope) * 0.7
    return tuple(w.tolist())


def held_out(id_: Column) -> Column:
    """Marks the third of all documents whose labels are for testing only."""
    return F.crc32(id_.cast("string")) % 3 == 1


def score(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without any pattern.  Input
    columns with the names of new ones are replaced.
    """

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return docs.withColumn("score", of(text_col)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
