"""Toxicity scores from a learned lexicon, misspellings included.

Levenshtein automata of a document's words are intersected with the trie of
the lexicon: the states of the intersection are sets of trie nodes with the
edits spent so far. They are built on demand and remembered, so most words
leave the automaton after a few letters. Each hit is weighed by its context
window: quoted terms count little, abuse close to other abuse counts more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import stored, unused
from corpusloom.sources.tables import read_table

#: Labelled documents of each class that the model is fitted on (in expectation); they bound its lexicon.
SAMPLE_DOCS = 6000

#: A term is in the lexicon if it has this many contexts in toxic texts and
#: this log-odds against clean ones.
MIN_CONTEXTS, MIN_LOG_ODDS = 4, 3.0

#: A term tolerates one edit for each so many letters, up to the limit. Allowing
#: one for four letters too finds fewer toxic texts and flags more clean ones.
LETTERS_PER_EDIT, MAX_EDITS = 5, 2

#: Letters before and after a hit that are searched for quotation marks and for other hits.
WINDOW = 60
QUOTED_WEIGHT, NEAR_ABUSE_WEIGHT = 0.2, 1.5

_QUOTES = "\"“”„«»‹›"
_WORD = re.compile(r"\w+")
_CACHED_WORDS, _CACHED_MOVES = 500_000, 500_000


class LexiconAutomaton:
    """Finds the lexicon terms within a few edits of a word."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]  # edits that the longest term below a node tolerates
        self.ends: dict[int, str] = {}
        for term in terms:
            node, edits = 0, self.tolerated(term)
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits)
            self.ends[node] = term
        self.start = self._closed({(0, 0)})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    @staticmethod
    def tolerated(term: str) -> int:
        return min(MAX_EDITS, len(term) // LETTERS_PER_EDIT)

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """The state with the nodes that leaving out letters of a term leads to."""
        todo = list(state)
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.allowed[child] and (child, edits + 1) not in state:
                    state.add((child, edits + 1))
                    todo.append((child, edits + 1))
        return frozenset(state)

    def _move(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            for other, child in self.children[node].items():
                if other == letter:
                    after.add((child, edits))
                elif edits < self.allowed[child]:
                    after.add((child, edits + 1))
            if edits < self.allowed[node]:
                after.add((node, edits + 1))
        return self._closed(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its edits; of equally close ones, the first in the alphabet."""
        state = self.start
        for letter in word:
            if (after := self.moves.get((state, letter))) is None:
                if len(self.moves) >= _CACHED_MOVES:
                    self.moves.clear()
                after = self.moves[state, letter] = self._move(state, letter)
            if not after:
                return None
            state = after
        found = [(edits, self.ends[node]) for node, edits in state if node in self.ends]
        found = [(edits, term) for edits, term in found if edits <= self.tolerated(term)]
        return min(found)[::-1] if found else None


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, ordinary words that only resemble terms, and a fitted logistic curve."""

    weights: dict[str, float]
    ordinary: frozenset[str]
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.terms = model, LexiconAutomaton(sorted(model.weights))
        self.seen: dict[str, tuple[float, int] | None] = {}

    def hit(self, word: str) -> tuple[float, int] | None:
        """Weight of the term that a word stands for, and its edits."""
        if word not in self.seen:
            if len(self.seen) >= _CACHED_WORDS:
                self.seen.clear()
            found = self.terms.match(word)
            if found and found[1] and word in self.model.ordinary:
                found = None
            self.seen[word] = found and (self.model.weights[found[0]], found[1])
        return self.seen[word]

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Summed weights of exact and of misspelt hits, each by its context."""
        text = (text or "").lower()
        if not any(map(self.hit, set(_WORD.findall(text)))):
            return 0.0, 0.0
        hits = [(m.start(), m.end(), h) for m in _WORD.finditer(text) if (h := self.hit(m[0]))]
        out = [0.0, 0.0]
        for i, (start, end, (weight, edits)) in enumerate(hits):
            before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
            if sum(map(before.count, _QUOTES)) % 2 and any(x in after for x in _QUOTES):
                weight *= QUOTED_WEIGHT
            elif i and start - hits[i - 1][1] <= WINDOW or i + 1 < len(hits) and hits[i + 1][0] - end <= WINDOW:
                weight *= NEAR_ABUSE_WEIGHT
            out[edits > 0] += weight
        return out[0], out[1]


def _evidence(model: ToxicityModel):
    scorer: list[_Scorer] = []

    def of(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(_Scorer(model))
        exact, misspelt = np.array([scorer[0].evidence(x.as_py()) for x in texts], np.float64).reshape(-1, 2).T
        return pa.StructArray.from_arrays([pa.array(exact), pa.array(misspelt)], ["exact", "misspelt"])

    return F.arrow_udf(of, "struct<exact: double, misspelt: double>")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, around, toxic = [], [], []
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            own = _WORD.findall((text.as_py() or "").lower())
            words += own
            around += map(" ".join, zip(["", *own], [*own[1:], ""], strict=False))
            toxic += [label.as_py()] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(around, pa.string()), pa.array(toxic, pa.int32())], ["word", "around", "toxic"])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of ``y`` on two columns by Newton's method, with a small ridge."""
    x, ridge, beta = np.c_[np.ones(len(x)), x], np.diag([1e-3, 1e-2, 1e-2]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += step * min(1, 4 / max(1e-9, np.abs(step).max()))
    return tuple(float(b) for b in beta)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn a lexicon and a curve from about ``sample_docs`` whole texts of each class.

    Terms are counted by their distinct neighbours, so words of a text that was
    copied often are no evidence. A third of the sample fits the curve, on
    texts that the lexicon has not seen. Rows without a text or label are
    ignored; without toxic examples all scores are the share of toxic texts.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    rows = rows.filter("text is not null and toxic in (0, 1)")
    sizes = dict(rows.groupBy("toxic").count().collect())
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic") == 1, sample_docs / sizes.get(1, 1)).otherwise(sample_docs / sizes.get(0, 1))
    sample = stored(rows.filter(chance < share).dropDuplicates(["text"]))
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), F.col("text")), F.lit(3)) == 0
    words = sample.filter(~for_curve).repartition("text").mapInArrow(_contexts, "word string, around string, toxic int")
    counts = stored(
        words.distinct().groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    total = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    odds = F.ln((F.col("bad") + 0.5) / (total[0] + 1)) - F.ln((F.col("good") + 0.5) / (total[1] + 1))
    terms = counts.filter((F.col("bad") >= MIN_CONTEXTS) & (odds >= MIN_LOG_ODDS)).select("word", odds.alias("odds"))
    weights = dict(terms.collect())

    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(sorted(weights))
        for batch in batches:
            yield batch.filter(pa.array([automaton.match(x.as_py()) is not None for x in batch["word"]], pa.bool_()))

    ordinary = frozenset(r.word for r in counts.filter("good > 0").select("word").mapInArrow(resembling, "word string").collect())
    model = ToxicityModel(weights, ordinary)
    points = sample.filter(for_curve).select(_evidence(model)("text").alias("e"), "toxic").select("e.*", "toxic").collect()
    data = np.array(points, np.float64).reshape(-1, 3)
    # Sampling changed the classes' shares; the curve is for the texts as they come.
    kept = [min(1.0, sample_docs / sizes.get(c, 1)) for c in (0, 1)]
    # Where examples of misspellings are few, they count half as much as exact hits.
    base, exact, more = _fit_curve(np.c_[data[:, 0] + data[:, 1] / 2, data[:, 1]], data[:, 2])
    return ToxicityModel(weights, ordinary, (base + float(np.log(kept[0] / kept[1])), exact, exact / 2 + more))


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, the chance that a text is toxic) and ``predicted`` to ``df``.

    Columns of these names are replaced. Null and empty texts have no hits and
    get the lowest score that texts without hits get.
    """
    found, (base, exact, misspelt) = unused(df, "found"), model.curve
    out = df.withColumn(found, _evidence(model)(F.col(text)))
    chance = 1 / (1 + F.exp(-(base + exact * F.col(f"{found}.exact") + misspelt * F.col(f"{found}.misspelt"))))
    return out.withColumn("score", chance).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop(found)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of them, the held-out ones, had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit(docs.filter(~held_out).join(labels, "doc_id"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
