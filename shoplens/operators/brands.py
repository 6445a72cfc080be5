"""One standard spelling for every brand."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.functions.columns import ColumnOrName

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

BRANDS_DDL = "brand string, standard_brand string, rows bigint"


def trimmed(text: ColumnOrName) -> Column:
    """The text without white space at its ends, non-breaking blanks and the like included."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def canonical_caseless(text: str) -> str:
    """Equal for texts that differ only in letter case or in how an accent is stored (Unicode's canonical caseless match)."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_caseless)


def standard_brands(silver: DataFrame) -> DataFrame:
    """Per distinct brand text: ``brand``, ``standard_brand`` and its ``rows``. NULL brands are left out.

    Spellings of one brand differ in letter case, in white space around them or in how accents are stored. The standard
    is the trimmed spelling on the most rows, the least by code point among equals. Rows are counted per text first, so
    that only distinct texts leave the JVM to be folded and a brand on a third of all rows is one row from there on.
    """
    counts = silver.where("brand is not null").groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
    keyed = counts.withColumn("trimmed", trimmed("brand")).withColumn("same", _folded("trimmed"))
    spelt = keyed.withColumn("all_rows", F.sum("rows").over(Window.partitionBy("same", "trimmed")))
    most = F.min(F.struct(-F.col("all_rows"), "trimmed")).over(Window.partitionBy("same"))
    return spelt.select("brand", most["trimmed"].alias("standard_brand"), "rows")
