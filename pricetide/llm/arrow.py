"""Arrow-batched functions over text columns, and staging of compact results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pricetide.session import shared_dir
from pricetide.sources.tables import table_path

#: Texts differ in length by orders of magnitude, so batches are bounded by bytes as well as by rows.
BATCH_ROWS = 2_000
BATCH_BYTES = 16 << 20


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A landed table as it is, with batches to Python bounded in rows and bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_path(tables_dir, name))


def map_texts(docs: DataFrame, keep: list[str], text_col: str, outputs: str,
              make: Callable[[], Callable[[pa.Array], dict[str, pa.Array]]]) -> DataFrame:
    """Columns ``keep`` of each row, followed by columns computed from its text.

    ``make`` runs once per task and returns the function from a string array to
    the arrays named in ``outputs`` (a DDL schema).  A null text reads as empty;
    a kept column that shares the name of an output gives way to the output.
    Other columns never leave the JVM.
    """
    made = T.StructType.fromDDL(outputs)
    keep = [c for c in keep if c not in made.fieldNames()]
    schema = T.StructType([docs.schema[c] for c in keep] + made.fields)
    source = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)],
                         F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                new = compute(batch.column(len(keep)))
                yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + [new[f] for f in made.fieldNames()],
                                                 names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def staged(df: DataFrame) -> DataFrame:
    """The rows written once to the session's checkpoint folder, for several later reads.

    The folder is shared by all executors, so a lost one costs nothing that was
    staged; Spark's cleaner removes the files when no plan refers to them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to a new folder of the shared one, and read from there."""
    path = f"{shared_dir(df.sparkSession)}/stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Tables that one piece of work writes for several later reads, removed together when it ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/stages/{name}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows written once with a key of their own, ``_row``, by which results find back to them.

    Ids may be missing or repeated; a key that is not written could differ at the next read.
    """
    return write_stage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def strings(arr: pa.Array) -> list[str]:
    return pc.fill_null(arr, "").to_pylist()
