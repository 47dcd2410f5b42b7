"""Documents that contain benchmark passages, found by spaced seeds.

A seed is the hash of a few words taken at the fixed positions of a mask; the
positions that the mask leaves out may hold any word, so a hit survives
substitutions. Seeds of the benchmark and of the documents are joined, and
around each hit the words of both texts are compared position by position.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import stored, unused
from corpusloom.sources.tables import read_table

#: Masks, and the number of words of the longest items that need them; a 0 is a position that may differ.
#: Together they hit every item in which ``MIN_SHARE`` of the words are in place.
MASKS = {
    "11111": math.inf,
    "1101011": math.inf,
    "11001011": math.inf,
    "111011": 15,
    "1111": 6,
    "11011": 6,
    "10111": 6,
    "11101": 6,
}

#: Shorter items are phrases that clean texts hold too.
MIN_WORDS = 5

#: Words compared around a hit, and the share of them that must agree.
WINDOW_WORDS = 20
MIN_SHARE = 0.8

#: Bits of the filter that tells which seeds the benchmark has (2 MB, whatever its size).
FILTER_BITS = 1 << 24

_BLOCK_CHARS = 1 << 22
_PRIME, _MIX = 0x100000001B3, 0x9E3779B97F4A7C15
_GAP, _PART, _WHOLE = range(3)


@cache
def _kinds() -> np.ndarray:
    """For each code point, whether it is a gap, part of a word, or a whole word.

    Scripts written without spaces have a word for each character.
    """
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    every = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, sys.maxunicode + 1)))
    unspaced = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    for kind, pattern in ((_PART, r"[\p{L}\p{M}\p{N}]+"), (_WHOLE, rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]&&[{unspaced}]]+")):
        for found in regex.finditer(pattern, every):
            kinds[slice(*found.span())] = kind
    return kinds


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base & (1 << 64) - 1, np.uint64)])


class WordHasher:
    """64-bit hashes of the words of texts, in lower case.

    Words are runs of letters and digits, or single characters in scripts written without spaces.
    """

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _block(self, text: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(text):
            self.up, self.down = _powers(_PRIME, len(text)), _powers(pow(_PRIME, -1, 1 << 64), len(text))
        kinds = np.r_[np.uint8(_GAP), _kinds()[text], np.uint8(_GAP)]
        part, whole = kinds == _PART, kinds == _WHOLE
        start = np.flatnonzero(whole[1:-1] | part[1:-1] & ~part[:-2])
        end = np.flatnonzero(whole[1:-1] | part[1:-1] & ~part[2:]) + 1
        sums = np.r_[np.uint64(0), np.cumsum((text + np.uint64(1)) * self.up[: len(text)], dtype=np.uint64)]
        mixed = (sums[end] - sums[start]) * self.down[start] * np.uint64(_MIX)
        return (mixed ^ mixed >> np.uint64(32)) * np.uint64(_MIX)

    def __call__(self, text: str | None) -> np.ndarray:
        text = (text or "").lower()
        raw = np.frombuffer(text.encode(), np.uint8) if text.isascii() else np.frombuffer(text.encode("utf-32-le"), np.uint32)
        out, at = [], 0
        while len(raw) - at > _BLOCK_CHARS:  # long texts in blocks that end between two words
            gap = np.flatnonzero(_kinds()[raw[at + _BLOCK_CHARS :]] != _PART)
            end = at + _BLOCK_CHARS + int(gap[0]) if len(gap) else len(raw)
            out.append(self._block(raw[at:end]))
            at = end
        return np.concatenate([*out, self._block(raw[at:])])


def masks_for(length: int) -> list[str]:
    """The masks that items of ``length`` words need; those under ``MIN_WORDS`` are not searched for."""
    return [mask for mask, longest in MASKS.items() if MIN_WORDS <= length <= longest]


def seeds_of(words: np.ndarray, masks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of some masks over the word hashes, and the positions where they begin."""
    seeds, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    numbers = {mask: i for i, mask in enumerate(MASKS, 1)}
    for mask in masks:
        n = max(0, len(words) - len(mask) + 1)
        seed = np.full(n, numbers[mask], np.uint64)
        for i in (i for i, x in enumerate(mask) if x == "1"):
            seed = (seed ^ words[i : i + n]) * np.uint64(_MIX)
            seed ^= seed >> np.uint64(29)
        seeds.append(seed)
        starts.append(np.arange(n))
    return np.concatenate(seeds), np.concatenate(starts)


def _filter_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple((seeds >> np.uint64(s) & np.uint64(FILTER_BITS - 1)).astype(np.int64) for s in (0, 32))


def _seed_table(texts: DataFrame, masks: Sequence[str] = (), wanted: bytes | None = None) -> DataFrame:
    """``(id, seed, start, length)`` of every seed of the items ``texts (id, text)``, or of
    those seeds of documents, by ``masks``, that the filter ``wanted`` has; ``length`` is in words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        has = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            ids, seeds, starts, lengths = ([np.empty(0, np.int64)] for _ in range(4))
            for i, text in zip(batch["id"].to_numpy(zero_copy_only=False), batch["text"], strict=True):
                words = hasher(text.as_py())
                seed, start = seeds_of(words, masks or masks_for(len(words)))
                if has is not None:
                    a, b = _filter_bits(seed)
                    kept = np.flatnonzero(has[a])
                    kept = kept[has[b[kept]]]
                    seed, start = seed[kept], start[kept]
                ids.append(np.full(len(seed), i))
                seeds.append(seed.view(np.int64))
                starts.append(start)
                lengths.append(np.full(len(seed), len(words)))
            columns = [pa.array(np.concatenate(x)) for x in (ids, seeds, starts, lengths)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "seed", "start", "length"])

    return texts.mapInArrow(rows, "id long, seed long, start long, length long")


def _seed_filter(seeds: DataFrame) -> bytes:
    """A bit set over the seeds, of fixed size, built on the executors."""
    bits = F.explode(F.array(*((F.shiftright("seed", s).bitwiseAND(FILTER_BITS - 1) + 1) for s in (0, 32))))
    # The SQL functions count buckets of 32,768 positions from 1, beginning with position 1.
    parts = (
        seeds.select(bits.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for bucket, part in parts.collect():
        out[bucket - 1] = np.frombuffer(part, np.uint8)
    return out.tobytes()


def _overlaps(texts: pa.Array, items: pa.Array) -> pa.Array:
    """For each text, the benchmark items it holds: item, first word, words compared and words that agree."""
    hasher, found = WordHasher(), []
    for text, candidates in zip(texts, items, strict=True):
        words, best = hasher(text.as_py()), {}
        for item in candidates.as_py():
            passage = hasher(item["text"])
            for shift in item["shifts"]:
                begin, end = max(0, -shift), min(len(passage), len(words) - shift)
                same = np.r_[0, np.cumsum(passage[begin:end] == words[begin + shift : end + shift])]
                size = min(WINDOW_WORDS, len(passage))
                if len(same) > size and (n := int((same[size:] - same[:-size]).max())) >= MIN_SHARE * size:
                    hit = {"item": item["item"], "start": shift + begin, "n_compared": size, "n_equal": n}
                    best[item["item"]] = max(best.get(item["item"], hit), hit, key=lambda x: (x["n_equal"], -x["start"]))
        found.append(list(best.values()))
    return pa.array(found, pa.list_(pa.struct([(k, pa.int64()) for k in ("item", "start", "n_compared", "n_equal")])))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``(id_col, item_id, start, n_compared, n_equal)``: the benchmark items that documents hold.

    A document holds an item if, in ``WINDOW_WORDS`` successive words of the
    item (all, if it has fewer), at least ``MIN_SHARE`` agree with the
    document's words at the same distances. Items under ``MIN_WORDS`` words
    are never reported, nor are null texts,
    documents without an id, and items without one. Rows that share a document
    or item id are read as separate texts; each pair of ids is reported once,
    at its best place.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).filter("id is not null and text is not null")
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    items = items.filter("id is not null and text is not null")
    seeds = stored(_seed_table(items))
    shortest = seeds.agg(F.min("length")).first()[0] or math.inf
    hits = stored(_seed_table(texts, masks_for(shortest), _seed_filter(seeds)))
    places = (
        hits.alias("d")
        .join(seeds.alias("b"), "seed")
        .groupBy(F.col("d.id"), F.col("b.id").alias("item"))
        .agg(F.collect_set(F.col("d.start") - F.col("b.start")).alias("shifts"))
    )
    passages = items.select(F.col("id").alias("item"), F.col("text").alias("passage")).distinct()
    candidates = stored(
        places.join(passages, "item")
        .groupBy("id")
        .agg(F.collect_list(F.struct("item", F.col("passage").alias("text"), "shifts")).alias("items"))
    )
    verify = F.arrow_udf(_overlaps, "array<struct<item: bigint, start: bigint, n_compared: bigint, n_equal: bigint>>")
    found = texts.join(candidates, "id").select("id", F.explode(verify("text", "items")).alias("hit")).select("id", "hit.*")
    best = found.groupBy("id", "item").agg(F.max_by(F.struct("start", "n_compared", "n_equal"), F.struct("n_equal", -F.col("start"))).alias("hit"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_id), "hit.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text", **columns) -> DataFrame:
    """The documents of ``docs`` that hold no benchmark item."""
    other = unused(docs, "other_id")
    found = find_leaks(docs, benchmark, id_col, text, **columns).select(F.col(id_col).alias(other)).distinct()
    return docs.join(found, docs[id_col] == found[other], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
