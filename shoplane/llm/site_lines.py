"""Boilerplate lines of sites: lines that stand on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.landing import landed
from shoplane.sources.dictionary import bounded_broadcast

# Frequent lines that are sent to every executor at most (16 bytes each); above, the pages are
# shuffled to them.
BROADCAST_LINES = 500_000

# A site's pages are dealt over so many tasks when they are shuffled.
SITE_PARTS = 64


def line_codes(text: Column) -> Column:
    """The code of each line, without the white space around it; null for a blank line."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(
        F.trim(F.regexp_replace(line, r"\s+", " ")) != "",
        F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))))


def drop_boilerplate_lines(pages: DataFrame, site: str, id_col: str = "doc_id",
                           text_col: str = "text", max_share: float = 0.005, min_pages: int = 5,
                           keep_first: bool = False) -> DataFrame:
    """Drop the lines that stand on more than ``max_share`` of their site's pages, and on
    ``min_pages`` pages at least, which spares small sites.

    Returns the input columns with the text changed, and ``lines_dropped``. With ``keep_first``
    the page with the smallest id keeps the line, so that no text is lost altogether. A line
    counts once per page and is compared without the white space around it; blank lines stay.
    Pages with a null site or text stay as they are; rows with equal ids are pages of their own.

    A site has at most (mean lines of a page / ``max_share``) frequent lines, however many pages
    it has, so the list per site that pages are held against is bounded.
    """
    own = pages.select(F.col(site).alias("site"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text")).where("site is not null and text is not null")
    lines = own.select("site", "id", F.explode(F.array_distinct(line_codes(F.col("text"))))
                       .alias("line")).where("line is not null")
    counted = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"),
                                                F.min("id").alias("first_id"))
    sizes = own.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    frequent = landed(counted.where(F.col("n") >= min_pages).join(sizes, "site")
                      .where(F.col("n") > max_share * F.col("pages"))
                      .select("site", "line", "first_id"), "site-lines")
    by_site = frequent.groupBy("site").agg(
        F.map_from_entries(F.collect_list(F.struct("line", "first_id"))).alias("frequent"))

    whole = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
                         F.col(site).alias("site"))
    if frequent.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES:
        joined = whole.join(bounded_broadcast(by_site, BROADCAST_LINES), "site", "left")
    else:
        part = F.pmod(F.xxhash64(f"page.{id_col}", f"page.{text_col}"), F.lit(SITE_PARTS))
        copies = by_site.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
        joined = whole.withColumn("part", part.cast("int")).join(copies, ["site", "part"], "left")

    text, first = F.col(f"page.{text_col}"), F.col("page")[id_col]
    codes = line_codes(text)
    listed = F.map_keys("frequent")
    if keep_first:
        owned = F.map_keys(F.map_filter("frequent", lambda _, i: i.eqNullSafe(first)))
        listed = F.array_except(listed, owned)
    kept = F.filter(F.arrays_zip(F.split(text, "\n").alias("line"), codes.alias("code")),
                    lambda x: ~F.coalesce(F.array_contains("listed", x["code"]), F.lit(False)))
    made = joined.withColumn("listed", listed).select("page", F.when(
        F.arrays_overlap(codes, "listed"), kept["line"]).alias("kept"))
    return made.select(
        *[F.coalesce(F.array_join("kept", "\n"), text).alias(c) if c == text_col
          else F.col(f"page.`{c}`") for c in pages.columns if c != "lines_dropped"],
        F.coalesce(F.size(F.split(text, "\n")) - F.when(F.col("kept").isNotNull(), F.size("kept")),
                   F.lit(0)).cast("long").alias("lines_dropped"))
