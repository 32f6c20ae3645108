"""Fill-in-the-middle documents, assembled from sorted pieces.

A document is cut into lines, the lines into a prefix, a middle and a suffix,
and these are put in the order in which a model learns to fill the middle.  No
text is ever moved as a whole: pieces of it are keyed by document and by their
position in the output, sorted within partitions, and read one after another,
so a document may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pricetide.llm.arrow import read_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The order of the parts in the output, by form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: The order of the parts in the original text.
ORIGINAL = (PREFIX, MIDDLE, SUFFIX)

#: Longer parts are cut into pieces of so many characters.
PIECE_CHARS = 1 << 16
#: Pieces wait for a batch until they hold so many characters.
BATCH_CHARS = 4 << 20

#: ``row`` and ``position`` order the pieces.  The first piece of a document
#: has no text and carries what is known of the document as a whole.
PIECES = "row long, position long, text string, n long, form string, prefix_chars long, middle_chars long"


def line_ends(text: str, count: int) -> int:
    """Where the first ``count`` lines of a text end."""
    at = 0
    for _ in range(count):
        at = text.find("\n", at) + 1
        if not at:
            return len(text)
    return at


def split(text: str, key: str, seed: int, share: int, spm_share: int) -> tuple[int, str, dict[str, str]]:
    """Number of lines, form and parts of a text; a plain text is one part without a marker."""
    n = text.count("\n") + (not text.endswith("\n") and text != "")
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= share or any(m in text for m in ORIGINAL):
        return n, "plain", {"": text}
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    a = line_ends(text, first)
    b = a + line_ends(text[a:], second - first)
    return n, "spm" if h4 % 100 < spm_share else "psm", {PREFIX: text[:a], MIDDLE: text[a:b], SUFFIX: text[b:]}


class PieceWriter:
    """Rows of one schema, handed on in batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.chars = schema, [], 0

    def add(self, row: tuple, chars: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.chars += chars + 100
        if self.chars >= BATCH_CHARS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = zip(*self.rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)],
                                             schema=self.schema)
        self.rows, self.chars = [], 0


def piece_schema(kept: list[T.StructField]) -> T.StructType:
    return T.StructType(kept + T.StructType.fromDDL(PIECES).fields)


def arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def middle_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, share: int = 100,
                  spm_share: int = 50) -> DataFrame:
    """Pieces of every document's output, sorted by document and output position within partitions.

    ``share`` of 100 documents are rearranged, ``spm_share`` of 100 of these
    with the suffix first; both, and the cuts, are drawn from a hash of the
    seed and the id.  Empty texts, and texts that contain a marker, stay plain.
    A null text reads as empty, a null id as an empty one, and repeated rows are
    documents of their own.  ``docs`` has to return the same rows in the same
    order whenever a task is repeated, as a table does.
    """
    key = T.StructField("id", docs.schema[id_col].dataType)
    schema = piece_schema([key])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = PieceWriter(arrow_schema(schema))
        for batch in batches:
            for row, id_, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                n, form, parts = split(text, "" if id_ is None else str(id_), seed, share, spm_share)
                plain = form == "plain"
                yield from out.add((id_, row, 0, None, n, form, None if plain else len(parts[PREFIX]),
                                    None if plain else len(parts[MIDDLE])))
                position = 1
                for part in ORDERS.get(form, ("",)):
                    whole = part + parts[part]
                    for at in range(0, len(whole), PIECE_CHARS):
                        piece = whole[at:at + PIECE_CHARS]
                        yield from out.add((id_, row, position, piece, None, None, None, None), len(piece))
                        position += 1
        yield from out.flush()

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                         F.col(f"`{text_col}`").cast("string").alias("text"))
    return source.mapInArrow(run, schema).repartition("row").sortWithinPartitions("row", "position")


class Digest:
    """SHA-256 of a text that arrives in pieces."""

    type = T.StringType()

    def __init__(self):
        self.sha = hashlib.sha256()

    def add(self, piece: str) -> None:
        self.sha.update(piece.encode())

    def result(self) -> str:
        return self.sha.hexdigest()


class Text:
    """The text itself, for outputs that fit in a row."""

    type = T.StringType()

    def __init__(self):
        self.pieces: list[str] = []

    def add(self, piece: str) -> None:
        self.pieces.append(piece)

    def result(self) -> str:
        return "".join(self.pieces)


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sorted pieces as dictionaries, one after another."""
    for batch in batches:
        names = batch.schema.names
        for values in zip(*(c.to_pylist() for c in batch.columns)):
            yield dict(zip(names, values))


def assembled(pieces: DataFrame, name: str, make: Callable[[], Digest | Text] = Text) -> DataFrame:
    """One row for each document of sorted pieces, with their sum in a column ``name``."""
    heads = [f for f in pieces.schema.fields if f.name not in ("position", "text")]
    schema = T.StructType(heads + [T.StructField(name, make.type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, head, total = PieceWriter(arrow_schema(schema)), None, None
        for piece in documents_of(batches):
            if piece["position"] == 0:
                if head:
                    result = total.result()
                    yield from out.add((*head, result), len(result))
                head, total = tuple(piece[f.name] for f in heads), make()
            else:
                total.add(piece["text"])
        if head:
            yield from out.add((*head, total.result()))
        yield from out.flush()

    return pieces.mapInArrow(run, schema)


def restored_pieces(pieces: DataFrame, name: str | None = None) -> DataFrame:
    """Pieces of outputs, put back in the order of the original texts and without markers.

    Only the form and the output are used: a piece that begins with a marker
    begins a part, and parts of one form always come in one order.  The
    partitions stay as they are and are sorted anew.  With a ``name``, the
    digest of the output, taken on the way, is kept in a column of this name.
    """
    extra = [T.StructField(name, T.StringType())] if name else []
    schema = T.StructType(pieces.schema.fields + extra)
    names = pieces.schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, head, digest, offset = PieceWriter(arrow_schema(schema)), None, Digest(), 0

        def close() -> Iterator[pa.RecordBatch]:
            if head:
                yield from out.add((*head.values(), *([digest.result()] if name else [])))

        for piece in documents_of(batches):
            if piece["position"] == 0:
                yield from close()
                head, digest, offset = piece, Digest(), 0
                continue
            text = piece["text"]
            digest.add(text)
            if head["form"] != "plain" and text[:len(PREFIX)] in ORIGINAL:
                # Parts are far apart, so that no number of pieces reaches from one into the next.
                offset = ORIGINAL.index(text[:len(PREFIX)]) << 40
                text = text[len(PREFIX):]
            if text:
                moved = piece | {"position": piece["position"] + offset, "text": text}
                yield from out.add((*(moved[c] for c in names), *([None] if name else [])), len(text))
        yield from close()
        yield from out.flush()

    return pieces.mapInArrow(run, schema).sortWithinPartitions("row", "position")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **shares: int) -> DataFrame:
    """Each document's id, line count, form, part lengths and rearranged text (``output``)."""
    made = assembled(middle_pieces(docs, id_col, text_col, **shares), "output")
    return made.withColumnRenamed("id", id_col).drop("row")


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's output, and of the text restored from it."""
    pieces = restored_pieces(middle_pieces(read_texts(spark, tables_dir)), "output_sha256")
    return (assembled(pieces, "restored_sha256", Digest)
            .select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                    "restored_sha256"))
