"""Text operators on whole columns: search keywords, word splitting and JSON tag arrays.

Everything runs inside the JVM as Spark SQL expressions. Spark has no NFKC function of its own,
so normalisation calls the ICU normaliser that ships with Spark (it backs Spark's collations)
through the built-in ``java_method``; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A keyword token is a maximal run of Unicode letters and digits (Java regex classes).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Schema of one content tag in the material feed.
TAG_SCHEMA = "array<struct<contentTagName:string,contentTagId:string>>"


# ICU's static NFKC entry point: Normalizer.compose(text, compat=true).
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfkc_lower(text) -> Column:
    """NFKC-normalise then lower-case; full-width letters and compatibility forms fold."""
    col = F.col(text) if isinstance(text, str) else text
    nfkc = F.call_function("java_method", F.lit(ICU_NORMALIZER), F.lit("compose"), col,
                           F.lit(True))
    return F.when(col.isNotNull(), F.lower(nfkc))


def keyword_tokens(text) -> Column:
    """Array of keyword tokens of a search text (NFKC, lower case, letter/digit runs)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(nfkc_lower(col), F.lit(TOKEN_PATTERN), 0)


def explode_keywords(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``position`` (1-based), ``keyword``.

    A text without tokens gives no row, as a lateral join drops rows without output.
    """
    return (df.select(*keep, keyword_tokens(text).alias("_tokens"))
              .select(*keep, F.posexplode("_tokens").alias("position", "keyword"))
              .withColumn("position", (F.col("position") + 1).cast("int")))


# Han letters and all signs stand alone; other letters and digits belong to the run that they are in.
UNIT_PATTERN = r"(?s)[\p{L}\p{N}&&[^\p{IsHan}]]+|."


def text_units(text) -> Column:
    """The units of a text, which together are the text: a term that does not cut a word is a
    sequence of whole units."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                F.lit(UNIT_PATTERN), 0)


def space_words(text) -> Column:
    """Split on each single space; trailing empty words are dropped, an empty text is one
    empty word, and a text of spaces only has no words (Java ``String.split`` semantics)."""
    col = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(col, r" +\z", "")
    return (F.when(col.isNull(), F.lit(None))
             .when(col == F.lit(""), F.array(F.lit("")))
             .when(stripped == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, " ", -1)))


def explode_words(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per space-separated word with its 1-based index and length in code points.

    Rows that yield no word stay, with null index, word and length (a left lateral join).
    """
    return (df.select(*keep, space_words(text).alias("_words"))
              .select(*keep, F.posexplode_outer("_words").alias("word_index", "word"))
              .select(*keep,
                      (F.col("word_index") + 1).cast("int").alias("word_index"),
                      "word",
                      F.length("word").cast("int").alias("word_length")))


def json_tag_array(text) -> Column:
    """Parse a JSON array of tag objects; anything that is not a JSON array gives null."""
    col = F.col(text) if isinstance(text, str) else text
    is_array = F.ltrim(col).startswith("[")
    return F.when(is_array, F.from_json(col, TAG_SCHEMA))


def explode_json_tags(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per tag object (``tag_index``, name, id); rows without tags stay with nulls."""
    return (df.select(*keep, json_tag_array(text).alias("_tags"))
              .select(*keep, F.posexplode_outer("_tags").alias("tag_index", "_tag"))
              .select(*keep,
                      F.when(F.col("_tag").isNotNull(), F.col("tag_index") + 1)
                       .cast("int").alias("tag_index"),
                      F.col("_tag.contentTagName").alias("content_tag_name"),
                      F.col("_tag.contentTagId").alias("content_tag_id")))
