"""Language identification with spans of mixed-language text.

The script of a word narrows its candidate languages, character trigrams score
it for each, and a Viterbi pass with a penalty for switching labels the words
of a text, so that single odd words do not break a span.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import unused
from corpusloom.sources.tables import read_table

#: Letters of scripts by code point ranges; all others are one further script.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}

#: Documents of each language that the model is fitted on (in expectation), and trigrams it keeps.
SAMPLE_DOCS, MODEL_GRAMS = 3000, 50_000

#: A language is a candidate for a script that has this share of its letters.
SCRIPT_SHARE = 0.01

#: Log-likelihood that one word can lend or cost a language, and the cost of a switch.
WORD_LIMIT, SWITCH_PENALTY = 8.0, 20.0

#: A document is accepted if one language covers this share of its letters.
MIN_SHARE = 0.5

UNKNOWN = "und"

_WORD = r"\p{L}[\p{L}\p{M}]*"
_CACHED_WORDS, _BLOCK_WORDS = 400_000, 1 << 20


#: How far a text's trigrams may be from usual (0) towards never seen in the language
#: (1), and the standard deviations of a text's mean that count as chance.
MAX_SURPRISE, CHANCE = 0.5, 4.0

#: What is found out about a text.
FOUND = "struct<lang: string, score: double, surprise: double, spans: array<struct<lang: string, start: int, end: int>>>"


def _script(char: str) -> str:
    code = ord(char)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= code <= b for a, b in ranges)), "other")


def _grams(word: str) -> list[str]:
    word = f" {word} "
    return [word[i : i + 3] for i in range(len(word) - 2)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log-likelihood of each trigram under them, and their scripts."""

    languages: tuple[str, ...]
    grams: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, tuple[bool, ...]]
    #: Mean log-likelihood of a trigram in texts of each language, and its deviation
    #: as a share of the distance to trigrams that are never seen.
    usual: np.ndarray
    spread: np.ndarray


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit a model on whole texts of about ``sample_docs`` documents of each language.

    Rows without a text or language are ignored; with none left, the model
    knows no language and labels everything as unknown.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null and lang is not null")
    sizes = dict(rows.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel((), {}, np.zeros((0, 0), np.float32), {}, np.zeros(0), np.zeros(0))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, total = regex.compile(_WORD), Counter()
        for batch in batches:
            for x, y in zip(batch["text"], batch["lang"], strict=True):
                language = y.as_py()
                for w, n in Counter(word.findall(x.as_py().lower())).items():
                    total[language, True, _script(w[0])] += n * len(w)
                    for gram in _grams(w):
                        total[language, False, gram] += n
        keys = list(zip(*total, strict=True)) or [(), (), ()]
        kinds = pa.string(), pa.bool_(), pa.string()
        columns = [pa.array(x, t) for x, t in zip(keys, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(total.values(), pa.int64())], ["lang", "is_script", "gram", "n"])

    counts = rows.filter(chance < share[F.col("lang")]).mapInArrow(count, "lang string, is_script boolean, gram string, n long")
    counts = counts.groupBy("is_script", "gram", "lang").agg(F.sum("n").alias("n"))
    table = counts.groupBy("is_script", "gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"), F.sum("n").alias("n"))
    top = table.orderBy(F.desc("is_script"), F.desc("n"), "gram").limit(MODEL_GRAMS).collect()
    languages = tuple(sorted(sizes))
    letters = {r.gram: np.array([r.by.get(x, 0) for x in languages]) for r in top if r.is_script}
    grams = [r for r in top if not r.is_script]
    n = np.array([[r.by.get(x, 0) for x in languages] for r in grams] + [[0] * len(languages)], np.float64) + 0.5
    known = sum(letters.values(), np.ones(len(languages)))
    scripts = {k: tuple(bool(x) for x in v >= SCRIPT_SHARE * known) for k, v in letters.items()}
    share = n / n.sum(axis=0)
    scores = np.log(share)
    usual = (share * scores).sum(axis=0)
    spread = np.sqrt((share * (scores - usual) ** 2).sum(axis=0)) / (usual - scores[-1])
    return LanguageModel(languages, {r.gram: i for i, r in enumerate(grams)}, scores.astype(np.float32), scripts, usual, spread)


class _WordScores:
    """Scores of the words seen so far: a row of ``table`` and a length for each."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.zeros((0, len(model.languages)), np.float32)
        self.surprise = self.table
        self.letters = np.zeros(0, np.int64)
        self.barred: dict[str, np.ndarray] = {}

    def _barred(self, char: str) -> np.ndarray:
        """The languages that the script of a letter rules out."""
        if char not in self.barred:
            candidates = np.array(self.model.scripts.get(_script(char), ()), bool)
            self.barred[char] = ~candidates if candidates.any() else np.zeros(len(self.model.languages), bool)
        return self.barred[char]

    def add(self, words: list[str]) -> None:
        """Score the words that are new."""
        if new := [w for w in dict.fromkeys(words) if w not in self.rows]:
            row_of, padded = self.model.grams.get, [f" {w.lower()} " for w in new]
            grams = np.array([row_of(w[i : i + 3], -1) for w in padded for i in range(len(w) - 2)])
            starts = np.cumsum([0] + [len(w) - 2 for w in padded[:-1]])
            scores = np.add.reduceat(self.model.scores[grams], starts)
            letters = np.array([len(w) for w in new])
            surprise = (letters[:, None] * self.model.usual - scores) / (self.model.usual - self.model.scores[-1])
            self.surprise = np.concatenate([self.surprise, surprise.astype(np.float32)])
            scores[np.array([self._barred(w[0]) for w in new])] = -np.inf
            scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.table = np.concatenate([self.table, scores])
            self.letters = np.concatenate([self.letters, letters])


def label_words(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best language of each word by Viterbi, over many texts at once.

    ``scores`` has a row for each word of all texts, one text after the other;
    ``lengths`` has the words of each text and must not increase.
    """
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    n_texts, n_langs = len(lengths), scores.shape[1]
    came, states = np.empty(scores.shape, np.uint16), np.arange(n_langs, dtype=np.uint16)
    best = np.zeros((n_texts, n_langs), np.float32)
    active = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if n_texts else 0), side="left")
    for t, k in enumerate(active):
        rows, now = starts[:k] + t, best[:k]
        top = now.argmax(axis=1)
        switched = now.max(axis=1, keepdims=True) - SWITCH_PENALTY
        came[rows] = np.where(switched > now, top[:, None], states)
        best[:k] = np.maximum(now, switched) + scores[rows]
    labels, state = np.empty(len(scores), np.uint16), best.argmax(axis=1)
    for t, k in zip(range(len(active) - 1, -1, -1), active[::-1], strict=True):
        rows = starts[:k] + t
        labels[rows] = state[:k]
        state[:k] = came[rows, state[:k]]
    return labels


def _spans(word: regex.Pattern, text: str, words: list[str], labels: np.ndarray, languages: tuple[str, ...]) -> list[dict]:
    cuts = np.r_[0, np.flatnonzero(np.diff(labels.astype(np.int32))) + 1, len(labels)]
    if len(cuts) == 2:
        places = [(word.search(text).start(), text.rfind(words[-1]) + len(words[-1]))]
    else:
        ends = [m.span() for m in word.finditer(text)]
        places = [(ends[a][0], ends[b - 1][1]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [{"lang": languages[labels[a]], "start": x, "end": y} for a, (x, y) in zip(cuts, places, strict=False)]


def _identify(model: LanguageModel):
    cache: list[_WordScores] = []

    def of(texts: pa.Array) -> pa.Array:
        word = regex.compile(_WORD)
        if not cache or len(cache[0].rows) > _CACHED_WORDS:
            cache[:] = [_WordScores(model)]
        seen = cache[0]
        found = [{"lang": UNKNOWN, "score": 0.0, "surprise": math.inf, "spans": []} for _ in range(len(texts))]

        def label(block: list[tuple[int, str, list[str]]]) -> None:
            block.sort(key=lambda x: -len(x[2]))
            lengths = np.array([len(x[2]) for x in block])
            every = list(chain.from_iterable(x[2] for x in block))
            seen.add(every)
            at = np.fromiter(map(seen.rows.__getitem__, every), np.int64, len(every))
            labels, letters, end = label_words(seen.table[at], lengths), seen.letters[at], 0
            surprises = seen.surprise[at, labels]
            for i, text, words in block:
                part = slice(end, end := end + len(words))
                by = np.bincount(labels[part], letters[part], len(model.languages))
                spans = _spans(word, text, words, labels[part], model.languages)
                best, total = by.argmax(), by.sum()
                surprise = float(surprises[part].sum() / total - CHANCE * model.spread[best] / math.sqrt(total))
                found[i] = {"lang": model.languages[best], "score": float(by[best] / total), "surprise": surprise, "spans": spans}

        block, size = [], 0
        for i, x in enumerate(texts):
            if model.languages and (words := word.findall(text := x.as_py() or "")):
                block.append((i, text, words))
                size += len(words)
            if size >= _BLOCK_WORDS:
                label(block)
                block, size = [], 0
        if block:
            label(block)
        span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("surprise", pa.float64()), ("spans", pa.list_(span))]))

    return of


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to ``df``, replacing columns of these names.

    ``lang_pred`` is the language that covers most letters and ``score`` the
    share it covers; ``spans`` are ``(lang, start, end)`` in characters. Null
    texts and texts without a letter are ``und`` with score 0 and no spans.
    Between languages that cover equally much, the alphabetical first wins.
    """
    found = unused(df, "found")
    out = df.withColumn(found, F.arrow_udf(_identify(model), FOUND)(F.col(text)))
    return out.withColumns({"lang_pred": F.col(f"{found}.lang"), "score": F.col(f"{found}.score"), "spans": F.col(f"{found}.spans")}).drop(found)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that one language covers for at least ``min_share`` of the letters, and that read like it.

    Some language covers any text best. One in an unknown language or script, or
    of random letters, is told by trigrams that are far less likely than usual in
    the languages of its words, beyond what chance explains in a text of its length.
    """
    out = docs.withColumn(found := unused(docs, "found"), F.arrow_udf(_identify(model), FOUND)(F.col(text)))
    return out.filter((F.col(f"{found}.score") >= min_share) & (F.col(f"{found}.surprise") <= MAX_SURPRISE)).drop(found)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that a quarter of them, the held-out ones, had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    model = fit(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
