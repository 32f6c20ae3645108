"""Byte-level BPE: encoding and decoding with a piece model built from a rank file."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.arrow import map_texts, read_texts, strings

#: How a text is split before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pre-tokens that a task remembers between batches.  Forgetting costs time, never correctness.
REMEMBERED = 250_000

#: One visible character for each byte, clear of white space and of the marks that piece models treat specially.
BYTE_CHARACTERS = [chr(0x4E00 + b) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file by id (one base64 token and its rank a line, ranks from 0 without gaps)."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised piece model of the vocabulary: byte-mapped pieces scored by negative rank.

    Merging the best-scored pair first is then merging the lowest rank first.
    Piece 0 is the obligatory unknown piece, so a token's piece is its rank plus 1.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join([BYTE_CHARACTERS[b] for b in token]), score=-rank)
    return model.SerializeToString()


class BytePairCodec:
    """Encodes texts to little-endian 32-bit ids and decodes such ids to bytes."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self.tokens = read_ranks(ranks_path)
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        self.split = regex.compile(pattern).findall
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=piece_model(self.tokens))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*parts) - self.known.keys())
        merged = []
        for part in new:
            data = part.encode()
            if data in self.ranks:
                self.known[part] = self.ranks[data].to_bytes(4, "little")
            else:
                merged.append((part, data.decode("latin-1").translate(_TO_CHARACTERS)))
        for (part, _), ids in zip(merged, self.encoder.encode([m for _, m in merged], num_threads=1)):
            self.known[part] = (np.array(ids, "<u4") - 1).astype("<u4").tobytes()
        known = self.known
        return [b"".join([known[p] for p in own]) for own in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_TO_CHARACTERS = {b: c for b, c in enumerate(BYTE_CHARACTERS)}


def encode_texts(docs: DataFrame, ranks_path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` and the token ids of every whole text, as ``ids array<int>``.

    One row per input row; a null or empty text has an empty array.  Special
    token strings inside a text are ordinary text.
    """

    def make():
        codec = BytePairCodec(ranks_path)

        def run(texts: pa.Array) -> dict[str, pa.Array]:
            encoded = codec.encode(strings(texts))
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype(np.int32)
            return {"ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4"))}

        return run

    return map_texts(docs, keep, text_col, "ids array<int>", make)


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, for every whole text.

    One row per input row: id, ``n_tokens``, ``ids_sha256`` over the ids as
    little-endian unsigned 32-bit integers and ``decoded_sha256``, which equals
    the digest of the text's UTF-8 bytes exactly when the round trip is lossless.
    A null text is encoded like an empty one.  Other columns are ignored.
    """

    def make():
        codec = BytePairCodec(ranks_path)

        def run(texts: pa.Array) -> dict[str, pa.Array]:
            encoded = codec.encode(strings(texts))
            return {"n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(e).hexdigest() for e in encoded]),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(e)).hexdigest() for e in encoded])}

        return run

    return map_texts(docs, [id_col], text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def byte_pairs_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip digests of all documents under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_texts(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"))
