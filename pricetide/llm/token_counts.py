"""Token counts under a piece vocabulary, by counting each distinct pre-token once."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricetide.llm.arrow import map_texts, read_texts, strings

#: A run of spaces with the word behind it, or a line end.  No piece of such a
#: vocabulary has a space after another character or holds a line end, so no
#: merge ever crosses from one pre-token to the next.
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
SPACE_PIECE = "▁"

#: Piece counts that a task remembers between batches.  Forgetting costs time, never correctness.
REMEMBERED = 300_000


class PieceCounter:
    """Pieces of whole texts: piece counts of distinct pre-tokens joined to each text's frequencies."""

    def __init__(self, model_path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as f:
            model.ParseFromString(f.read())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or any(
                SPACE_PIECE in p.piece.lstrip(SPACE_PIECE) or "\n" in p.piece for p in model.pieces):
            raise ValueError(f"{model_path}: its pieces or its normalisation cross pre-tokens")
        # The space that the model puts before a text is added once, before splitting.
        self.prefix = " " if spec.add_dummy_prefix else ""
        spec.add_dummy_prefix = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.pieces: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        frequencies = [Counter(PRE_TOKEN.findall(self.prefix + t.replace(SPACE_PIECE, " "))) if t else {}
                       for t in texts]
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        new = list(set().union(*frequencies) - self.pieces.keys())
        self.pieces.update(zip(new, map(len, self.encoder.encode(new, num_threads=1))))
        pieces = self.pieces
        return [sum([n * pieces[t] for t, n in f.items()]) for f in frequencies]


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One row per input row, repeated rows included: id, ``n_bytes``, ``n_tokens``
    and ``over_limit``.  A null or empty text has 0 of both.  Counts equal the
    tokenizer's own over the whole text, without begin or end tokens; texts of
    any length are counted whole.  Other columns are ignored.
    """

    def make():
        count = PieceCounter(model_path)
        return lambda texts: {"n_bytes": pa.compute.binary_length(texts).cast(pa.int64()),
                              "n_tokens": pa.array(count(strings(texts)), pa.int64())}

    counted = map_texts(docs, [id_col], text_col, "n_bytes long, n_tokens long", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32k piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_texts(spark, tables_dir), os.path.join(folder, "piece_bpe_32k.model"))
