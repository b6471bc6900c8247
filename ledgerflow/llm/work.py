"""Input tables and intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table

# White space that separates words: blank, tab, line feed, vertical tab, form
# feed, carriage return. ``bytes.split()`` splits on exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than its running tasks. The folder stays until the
    checkpoint folder is cleared, because results are read from it lazily.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *columns: str | Column) -> DataFrame:
    """The rows of ``df`` as ``row``, a number of their own as ``key``, and ``columns``.

    They are written once, so a row keeps its number however often it is read.
    """
    return saved(df.select(F.struct(*[df[c] for c in df.columns]).alias("row"),
                           F.monotonically_increasing_id().alias("key"), *columns), "numbered-rows")


def shuffle_width(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is set to, which follows the input's size."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def remainder(column: str, modulus: int) -> Column:
    """crc32 of the value written as text, modulo ``modulus``; null counts as the empty text."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus


def with_computed(df: DataFrame, keep: list[str], fields: str,
                  compute: Callable[[pa.RecordBatch], Sequence]) -> DataFrame:
    """The columns ``keep`` unchanged, then ``fields`` (a DDL list) as ``compute`` gives them.

    ``compute`` takes an Arrow batch of ``df`` and returns one sequence for each
    field, with a value for every row of the batch. Kept columns never pass
    through Python objects, so nulls and large whole numbers stay as they are.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([df.schema[c] for c in keep] + added.fields)
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(v, t) for v, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *made], schema.names)

    return df.mapInArrow(run, schema)


def rows_where(df: DataFrame, keep: Callable[[pa.RecordBatch], Sequence[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep`` is true; it takes an Arrow batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch), pa.bool_()))

    return df.mapInArrow(run, df.schema)
