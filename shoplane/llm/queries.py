"""Corpus jobs by name: each reads the tables of a folder and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.collocations import collocations
from shoplane.llm.decontamination import find_items
from shoplane.llm.languages import learn_profiles
from shoplane.llm.mixing import mix
from shoplane.llm.near_duplicates import near_duplicates
from shoplane.llm.personal_data import KINDS, personal_data
from shoplane.llm.pieces import decode_pieces, encode_pieces, packed_ids
from shoplane.llm.quality_rules import learn_rules, text_statistics
from shoplane.llm.samples import fold
from shoplane.llm.site_lines import drop_boilerplate_lines
from shoplane.llm.substrings import remove_repeats
from shoplane.llm.token_counts import token_count
from shoplane.llm.toxicity import learn_toxicity


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat passages of 50 words or more of documents with a
    smaller id, and the SHA-256 of the text without them."""
    made = remove_repeats(documents(spark, root), min_words=50)
    return made.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
                       "repeats")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over a context of 4096."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (documents(spark, root)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                    .alias("n_bytes"), token_count(F.col("text"), model_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, root)
    profiles = learn_profiles(docs.where(fold("doc_id") != 0))
    return profiles.predict(docs).select("doc_id", (fold("doc_id") == 0).alias("held_out"),
                                         "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(fold("doc_id") != 0))
    return model.score(docs).select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that stand on over 0.5 % of its source's documents."""
    return drop_boilerplate_lines(documents(spark, root), "source").select(
        "doc_id", "source", "lines_dropped", "text")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return find_items(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


# The tree of a mixed corpus: long and short documents, then languages, then sources.
def corpus_levels() -> dict[str, Column]:
    return {"domain": F.when(F.length("text") >= 4000, "long").otherwise("short"),
            "lang": F.col("lang"), "source": F.col("source")}


CORPUS_WEIGHTS = {"domain": {"long": 2.0, "short": 1.0},
                  "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Documents that make up half the corpus in words, mixed to the weights of its tree."""
    return mix(documents(spark, root), corpus_levels(), CORPUS_WEIGHTS).select(
        "doc_id", "lang", "source", "epoch")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word sequences."""
    return near_duplicates(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned rules keep it."""
    docs = documents(spark, root)
    rules = learn_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.kept()).alias("kept"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain spans, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    found = documents(spark, root).select("doc_id", personal_data(F.col("text")).alias("all"))
    plain = F.filter("all", lambda s: s["plain"])
    return found.withColumn("plain", plain).select(
        "doc_id", *[F.size(F.filter("plain", lambda s: s["kind"] == k)).cast("long")
                    .alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("all")).alias("spans"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of its token ids, the SHA-256 of the ids and of the text that they
    decode to, and how many of its bytes they stand for."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = F.col("ids")
    return encode_pieces(documents(spark, root), model_file).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(packed_ids(ids), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(ids, model_file).cast("binary"), 256).alias("decoded_sha256"),
        F.element_at("ends", -1).cast("long").alias("n_bytes"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(documents(spark, root))
