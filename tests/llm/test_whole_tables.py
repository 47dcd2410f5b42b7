"""Queries over whole tables, and the pipeline, against plain Python on small tables with odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from corpusloom.llm import byte_bpe, line_dedup, secret_scan, simhash

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# The keys and passwords here are made up for the test.
TEXTS = [
    None,
    "",
    " \n\t",
    "A line that many hold\nand one of its own",
    "a LINE that many hold \n\nshort\nPassword: \"abcdefgh12\" api-key=short",
    "AKIAABCDEFGHIJKL234 0123456789abcdef0123456789abcdef token=0123456789abcdef0123456789abcdef",
    "Ünïcode é 東京 🙂 secret = aaaaaaaaaa; apikey:'Zz+/_.=-99' AKIA123",
    "one two three four five six seven eight nine ten eleven twelve " * 30,
    "one two three four five six seven eight nine ten eleven twelve " * 30 + "end",
    "x" * 70_000 + "\n" + "word " * 5_000,
]


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    return [(i, text) for i, text in enumerate(TEXTS)] + [(4, TEXTS[4]), (50, TEXTS[7])]


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_lines", F.lit("x")).write.parquet(f"{path}/documents.parquet")
    return path


def _rows(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_lines_of_documents(spark, folder, docs):
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(LOWER)].add(i)

    def stays(i: int, line: str) -> bool:
        key = line.strip(SPACE).translate(LOWER)
        return len(key) < 10 or min(holders[key]) == i

    truth = Counter()
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if stays(i, x)]
        truth[i, len(lines), len(lines) - len(kept), _sha("\n".join(kept))] += 1
    assert _rows(line_dedup.document_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == truth


def test_secrets_of_documents(spark, folder, docs):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    truth = Counter()
    for i, text in docs:
        text = text or ""
        found = [
            [m for m in assign.finditer(text) if len(m[2]) >= 8],
            [m for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            [m for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32],
        ]
        spans = sorted((m.start(), kind, m.end()) for kind, matches in enumerate(found) for m in matches)
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        truth[(i, *map(len, found), _sha(listed))] += 1
    assert _rows(secret_scan.document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == truth


def test_fingerprints_of_documents(spark, folder, docs):
    codes = []
    for _, text in docs:
        words = re.findall(f"[^{SPACE}]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        codes.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    component = [i for i, _ in docs]
    for _ in docs:
        component = [min(c for c, y in zip(component, codes, strict=True) if (x ^ y).bit_count() <= 4) for x in codes]
    truth = Counter((i, f"{code:016x}", c) for (i, _), code, c in zip(docs, codes, component, strict=True))
    assert _rows(simhash.document_fingerprints(spark, folder), "doc_id", "fingerprint", "component_id") == truth


def test_tokens_of_documents(spark, folder, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE)
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    truth = Counter()
    for i, text in docs:
        ids = encoding.encode_ordinary(text or "")
        truth[i, len(ids), _sha(",".join(map(str, ids))), _sha(text or "")] += 1
    assert _rows(byte_bpe.document_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == truth


def test_pipeline_drops_what_its_stages_find(spark, small, tmp_path):
    own = spark.read.parquet(f"{small}/documents.parquet")
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    item = max((r.text for r in benchmark.select("text").collect() if r.text), key=len)
    # Made-up documents: one in a language without examples, one that holds a benchmark item.
    added = [(900_001, "今天天气很好，我们去公园散步，然后回家吃饭。" * 5), (900_002, f"Some of the words that came before it. {item}")]
    more = spark.createDataFrame(added, "doc_id long, text string")
    own.unionByName(more, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text", "round_trip", "n_tokens").collect()
    kept = {r.doc_id for r in out}
    assert all(r.round_trip for r in out) and len(kept) == len(out)
    assert not kept & {900_001, 900_002}
    texts = [r.text for r in out]
    assert len(set(texts)) == len(texts)
    assert len(kept) >= 0.8 * own.select("text").distinct().count()
