"""The corpus pipeline: from raw documents to a clean corpus mixed to target weights.

Each stage takes the documents that the one before it kept, and returns documents with the same
columns; the last one adds the epoch in which a document is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.decontamination import find_items
from shoplane.llm.landing import landed
from shoplane.llm.languages import UNKNOWN, learn_profiles
from shoplane.llm.mixing import mix
from shoplane.llm.near_duplicates import near_duplicates
from shoplane.llm.queries import CORPUS_WEIGHTS, corpus_levels, documents
from shoplane.llm.site_lines import drop_boilerplate_lines


KEY = "_document"


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key of id and text, as several may share an id."""
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("text_code")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter; those without a text or a letter go. This does not tell whether the
    text is in one of the learned languages: one in another language stays."""
    profiles = learn_profiles(docs)
    if not profiles.languages:  # no document tells its language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(profiles.language(F.col("text"))["lang_pred"] != UNKNOWN)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines, of which the first document that has one
    keeps it; those that consisted of such lines go."""
    made = drop_boilerplate_lines(docs, "source", keep_first=True)
    changed = F.col("lines_dropped") > 0
    return made.where(~changed | F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates; of rows that are equal in id
    and text, one."""
    rows = keyed(docs)
    groups = near_duplicates(rows, KEY).groupBy(KEY, "class_id").agg(F.count(F.lit(1)).alias("n"))
    marked = landed(groups.where(f"{KEY} != class_id or n > 1"), "copies-to-drop")
    repeated = rows.join(marked.where(f"{KEY} = class_id").select(KEY), KEY)
    once = repeated.groupBy(KEY).agg(F.min(F.struct(*docs.columns)).alias("doc")).select("doc.*")
    # Both sides grow with the corpus, so they are joined in the same way at every size.
    return rows.join(marked.hint("merge"), KEY, "left_anti").select(docs.columns).unionByName(once)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of three words or more; shorter ones stand in clean
    documents by chance."""
    rows = keyed(docs)
    found = find_items(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), KEY, fewest_words=3)
    return rows.join(landed(found.select(KEY).distinct(), "dropped"), KEY, "left_anti").select(
        docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that make up half of the words, mixed to the weights of the corpus."""
    return mix(docs, corpus_levels(), CORPUS_WEIGHTS)


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
