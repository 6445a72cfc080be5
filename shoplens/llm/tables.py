"""Small helpers shared by the text operators: stored intermediates and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shoplens.session import new_workspace

# Bytes of rows that may be broadcast. Hashed for a join they take about twice as much on each executor.
BROADCAST_BYTES = 32 << 20

# A word is a run of characters other than the six ASCII blanks.
BLANKS = r"\x20\x09-\x0D"
WORD = f"[^{BLANKS}]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps neither recompute it nor depend on one executor."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows take at most ``limit`` bytes; otherwise as it is, so that Spark shuffles the join.

    The bytes are measured, lists and texts included, which reads ``df`` once: it should be a stored table.
    """
    size = df.agg(F.sum(sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(16)))).first()[0]
    return F.broadcast(df) if (size or 0) <= limit else df


def _bytes(value: Column, kind: DataType) -> Column:
    """How many bytes the value takes in a row, roughly."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    if isinstance(kind, StructType):
        return sum((_bytes(value[f.name], f.dataType) for f in kind), F.lit(8))
    if isinstance(kind, ArrayType):
        return F.coalesce(F.aggregate(value, F.lit(8).cast("long"), lambda total, x: total + _bytes(x, kind.elementType).cast("long")), F.lit(8))
    return F.lit(8).cast("long")


def row_key() -> Column:
    """A hash that tells rows of documents apart by id and text."""
    return F.xxhash64("doc_id", "text")


def hash_remainder(column: str, divisor: int):
    """crc32 of the column as text, modulo ``divisor``: the fold a row belongs to. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
