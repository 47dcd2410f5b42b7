"""Byte-level BPE encoding and decoding by a sentencepiece model.

The model is serialised directly from a vocabulary of byte strings and ranks:
each byte becomes one character, each token one piece scored by its negative
rank, and normalisation is the identity. Merging the best-scored pair is then
the same as merging the lowest-ranked one, and piece numbers equal ranks.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from corpusloom.llm.common import unused
from corpusloom.sources.tables import read_table

#: Cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

#: Parts of texts whose ids each Python worker remembers, and characters encoded at once.
CACHED_PARTS, BLOCK_CHARS = 600_000, 1 << 20

# Visible ASCII stands for itself; every other byte is moved out of the way of
# the white space and control characters that sentencepiece treats specially.
_CHAR_OF = {b: b if 0x21 <= b <= 0x7E else 0x100 + b for b in range(256)}
_BYTE_OF = {c: b for b, c in _CHAR_OF.items()}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece numbers are the ranks."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    model = model_pb2.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece=token.decode("latin-1").translate(_CHAR_OF), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = model_pb2.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(ranks), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class _Encoder:
    """Encodes texts, remembering the ids of strings between single spaces.

    No piece reaches over a space that has other than white space on both
    sides, so the parts of a text between such spaces can be encoded alone.
    Ids are kept as the bytes of 32-bit numbers, which join quickly.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN)
        self.parts: dict[str, bytes | None] = {}
        tokens = [self.model.id_to_piece(i) for i in range(self.model.unk_id())]
        # Tokens that merging does not arrive at; a piece that is a token still stands for itself.
        self.unmerged = {t: [i] for i, (t, ids) in enumerate(zip(tokens, self.model.encode(tokens), strict=True)) if ids != [i]}

    def _encoded(self, pieces: list[str], firsts: list[int]) -> list[bytes]:
        """The ids of runs of pieces; ``firsts`` has where each run begins."""
        # The byte 0xFF is in no UTF-8 text, so it can separate the pieces while they are mapped.
        joined = b"\xff".join(map(str.encode, pieces))
        chars = joined.decode("latin-1").translate(_CHAR_OF).split(chr(_CHAR_OF[0xFF])) if pieces else []
        ids = self.model.encode(chars, num_threads=1)
        if self.unmerged:
            ids = [self.unmerged.get(c, x) for c, x in zip(chars, ids, strict=True)]
        ends = 4 * np.r_[0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))]
        flat = array("i", chain.from_iterable(ids)).tobytes()
        cuts = ends[[*firsts, len(pieces)]].tolist()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split.findall(x) for x in texts]
        return self._encoded(list(chain.from_iterable(pieces)), list(accumulate(map(len, pieces[:-1]), initial=0)) if pieces else [])

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit numbers."""
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        split = [x.split(" ") for x in texts]
        heads = [x.pop(0) for x in split]
        new = set(chain.from_iterable(split)).difference(self.parts)
        plain = [x for x in new if x and not x[0].isspace() and not x[-1].isspace()]
        self.parts.update(dict.fromkeys(new))  # those next to white space stay without ids
        pieces = self.split.findall("".join(f" {x}" for x in plain))
        starts = [i for i, x in enumerate(pieces) if x[0] == " "]  # no part has a space inside
        self.parts.update(zip(plain, self._encoded(pieces, starts), strict=True))
        out = self._whole(heads)
        for i, (head, parts) in enumerate(zip(heads, split, strict=True)):
            try:
                if parts and head[-1:].isspace():
                    raise TypeError
                out[i] += b"".join(map(self.parts.__getitem__, parts))
            except TypeError:  # a part without ids
                out[i] = self._whole([texts[i]])[0]
        return out


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> _Encoder:
    return _Encoder(model)


@lru_cache(maxsize=2)
def _token_bytes(model: bytes) -> list[bytes]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [pieces.id_to_piece(i).translate(_BYTE_OF).encode("latin-1") for i in range(pieces.unk_id())]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in blocks of limited length; null texts are empty."""
    block, size = [], 0
    for x in texts:
        block.append(x.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def _encoded(texts: pa.Array, model: bytes) -> pa.Array:
    ids = list(chain.from_iterable(map(_encoder(model), _blocks(texts))))
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(ids: pa.Array, model: bytes) -> pa.Array:
    tokens = _token_bytes(model)
    lists = (x.values.to_numpy().tolist() if x.is_valid else () for x in ids)
    return pa.array([b"".join(map(tokens.__getitem__, x)) for x in lists], pa.binary())


def encode(text: Column, model: bytes) -> Column:
    """The token ids (``array<int>``) of a text column; none for null or empty texts."""

    def ids_of(texts: pa.Array) -> pa.Array:
        return _encoded(texts, model)

    return F.arrow_udf(ids_of, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The bytes that a column of token ids stands for; none for null or empty lists.

    Ids outside the vocabulary are an error.
    """

    def bytes_of(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model)

    return F.arrow_udf(bytes_of, "binary")(ids)


def tokenize(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` (the ids turned back into bytes) to ``df``.

    Columns of these names are replaced; all rows stay, repeated ones too.
    """

    def both(texts: pa.Array) -> pa.Array:  # one function, as Spark would encode again to decode
        ids = _encoded(texts, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["token_ids", "decoded"])

    found = unused(df, "found")
    out = df.withColumn(found, F.arrow_udf(both, "struct<token_ids: array<int>, decoded: binary>")(F.col(text)))
    return out.withColumns({x: F.col(found)[x] for x in ("token_ids", "decoded")}).drop(found)


def default_model() -> bytes:
    """The model of the multilingual vocabulary in the folder ``TOKENIZER_DIR``."""
    return build_model(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = tokenize(read_table(spark, folder, "documents").select("doc_id", "text"), default_model())
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
