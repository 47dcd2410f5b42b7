"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by a self-join of a
binary trie: pairs of nodes are followed down together, their differing bits
are counted, and a pair is dropped once it exceeds the error budget.

Budget by parts: cut 64 bits into one part more than the allowed bits. For any
pair within the limit there is a rotation of the parts in which the first ``n``
parts differ in fewer than ``n`` bits, for every ``n``. So the trie is joined
once for each rotation, under that growing budget; the first part must be
equal, which gives Spark a key to partition by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import stored, unused
from corpusloom.llm.components import LocalComponents, connected_components
from corpusloom.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Node pairs followed at once; more are followed in turns, to bound memory.
FRONTIER = 1 << 20

#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, _BLOCK):
        block = range(start, min(start + _BLOCK, last))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in block]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a ``long``; zero for null or blank texts."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py() or b"", shingle_words) for x in texts.cast(pa.binary())], pa.int64())

    return of(text)


def _parts(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of each part, from the highest bit."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def close_pairs(codes: np.ndarray, widths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct ``codes`` that differ in fewer than ``n`` bits
    within their first ``n`` parts, for every ``n``; blocks of ``(i, j)``."""
    budget = np.repeat(np.arange(len(widths)), widths)
    heads = codes >> np.uint64(BITS - widths[0])
    starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
    ends = np.r_[starts[1:], len(codes)]
    # A node is a range of the sorted codes; a pair is (from, to, from, to, bits differing).
    stack = [(widths[0], np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        i, j = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(codes[i] ^ codes[j]) < len(widths)
        if (found := near & (i != j)).any():
            yield i[found], j[found]
        pairs = pairs[:, ~single]
        if not pairs.size or depth == BITS:
            continue
        if pairs.shape[1] > FRONTIER:
            stack += [(depth, x) for x in np.array_split(pairs, 2 + pairs.shape[1] // FRONTIER, axis=1)]
            continue
        ones = np.r_[0, np.cumsum((codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)]
        a0, a1, b0, b1, bits = pairs
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])  # where the bit turns to 1
        down = [(a0, a, b0, b, bits), (a, a1, b, b1, bits), (a0, a, b, b1, bits + 1)]
        other = a0 != b0  # a node with itself has this pair already
        down.append(tuple(x[other] for x in (a, a1, b0, b, bits + 1)))
        pairs = np.concatenate([np.stack(x) for x in down], axis=1)
        alive = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget[depth])
        stack.append((depth + 1, pairs[:, alive]))


def _links_in_partition(max_bits: int):
    parts = _parts(max_bits)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        turn, code, first = (rows[c].to_numpy() for c in ("turn", "code", "first"))
        for t in np.unique(turn):
            at = turn == t
            shift = np.uint64(parts[t][0])
            turned = code[at].view(np.uint64)
            if shift:
                turned = turned << shift | turned >> np.uint64(BITS) - shift
            order = np.argsort(turned)
            turned, ids = turned[order], first[at][order]
            widths = [w for _, w in parts[t:] + parts[:t]]
            local = LocalComponents(len(ids))
            for i, j in close_pairs(turned, widths):
                local.link(i, j)
            linked = np.flatnonzero(local.root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[local.root[linked]])], ["a", "b"])

    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id_col, fingerprint long, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are joined as one, and each task reports one link for a
    fingerprint rather than all its pairs, so large groups of copies stay
    cheap. Null and blank texts have fingerprint zero and link like others.
    Rows without an id get the component of their fingerprint, which is null
    if no row with an id has it.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text), shingle_words).alias("code")))
    classes = stored(prints.filter("id is not null").groupBy("code").agg(F.min("id").alias("first")))
    turns = F.array(
        *(
            F.struct(F.lit(i).alias("turn"), F.shiftrightunsigned(F.shiftleft("code", a), BITS - w).alias("head"))
            for i, (a, w) in enumerate(_parts(max_bits))
        )
    )
    turned = classes.select("code", "first", F.inline(turns)).repartition("turn", "head").select("turn", "code", "first")
    links = turned.mapInArrow(_links_in_partition(max_bits), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "first")
    classes = stored(
        classes.join(groups, "first", "left").select("code", F.coalesce("component", "first").alias("component_id"))
    )
    return prints.join(classes, "code", "left").select(F.col("id").alias(id_col), F.col("code").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents of ``docs`` with the smallest id of their group, and those without an id."""
    found = near_duplicates(docs, id_col, text, **options).filter(F.col(id_col) != F.col("component_id"))
    other = unused(docs, "other_id")
    losing = found.select(F.col(id_col).alias(other)).distinct()
    return docs.join(losing, docs[id_col] == losing[other], "left_anti")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
