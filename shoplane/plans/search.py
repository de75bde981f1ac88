"""What customers search for, in the words of the shop's own catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.text import nfkc_lower, text_units
from shoplane.functions.timefmt import day_of_millis
from shoplane.plans.dims import Dimensions, dimensions
from shoplane.plans.traffic import TrafficLog
from shoplane.sources.landing import landed
from shoplane.sources.tables import BEHAVIOUR_LOG, read_table

# The dimensions whose names are searched for, and the column that holds them.
NAMED = {"dim_base_trademark": "tm_name", "dim_base_category1": "name",
         "dim_base_category2": "name", "dim_base_category3": "name"}


def catalogue_terms(d: Dimensions) -> DataFrame:
    """Trademark and category names, normalised and without white space around them: ``term``."""
    name = F.lit(None).cast("string")
    for table, column in NAMED.items():
        name = F.when(F.col("sink_table") == table, F.col("attrs")[column]).otherwise(name)
    term = F.regexp_replace(nfkc_lower(name), r"^\s+|\s+\z", "")
    return d.current.select(term.alias("term")).where(F.col("term") != "").distinct()


def terms_in(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(text, term) for every term that a text names, overlapping ones included.

    A term is a sequence of the text's units (see :func:`shoplane.functions.text.text_units`). All
    sequences as long as some term are joined to the terms by equality, so the work grows with the
    texts and hardly with the number of terms.
    """
    terms = landed(terms.select("term", F.size(text_units("term")).alias("units")), "terms")
    lengths = sorted(r.units for r in terms.select("units").distinct().collect())
    units = texts.select("text", text_units("text").alias("units"))
    parts = units.select("text", "units", F.explode(F.lit(lengths).cast("array<int>")).alias("n")).where(
        F.size("units") >= F.col("n")).select("text", F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.size("units") - F.col("n") + 1),
            lambda i: F.array_join(F.slice("units", i, F.col("n")), "")))).alias("term"))
    return parts.join(terms.select("term"), "term").select("text", "term").distinct()


def catalog_searches_of(t: TrafficLog, terms: DataFrame) -> DataFrame:
    searches = landed(t.search_pages.where(F.col("item").isNotNull()).select(
        "mid", day_of_millis("ts").alias("day"), nfkc_lower("item").alias("text")), "searches")
    named = terms_in(searches.select("text").distinct(), terms)
    # Searches of a device are counted first, so a popular term does not gather in one task.
    devices = searches.join(named, "text").groupBy("day", "term", "mid").agg(F.count(F.lit(1)).alias("n"))
    return devices.groupBy("day", "term").agg(F.sum("n").alias("search_ct"),
                                              F.count("mid").alias("device_ct"))


def search_catalog_terms(spark: SparkSession, root: str) -> DataFrame:
    """Searches per day that name a trademark or category, and the devices that sent them."""
    return catalog_searches_of(TrafficLog(read_table(spark, root, BEHAVIOUR_LOG)),
                               catalogue_terms(dimensions(spark, root)))
