"""Lines that a site repeats on many of its pages: navigation, notices, signatures.

A line's frequency is the number of pages of its site that hold it, divided by all pages of
the site.  Lines are counted by hash with map-side partial sums, so a site with a third of all
pages is no heavier than others.

Short lines may recur by chance, long ones do not: a small part of the pages is enough for them.
But the long lines of an article recur in its copies too.  What tells them from a notice is the
rest of the page, for which the smallest hash of how its other lines start stands: copies mostly
agree in it, edited ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_dir

#: Boilerplate lines, 8 bytes each, up to which their table is sent to every executor.
BROADCAST_LINES = 1_000_000

#: Characters from which on a line is long, and the part of a site's pages that it has to be on.
LONG_LINE, LONG_RATIO = 120, 0.001


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(pages: DataFrame, site: str, text: str, ratio: float, min_pages: int,
                      count_copies: bool = True) -> DataFrame:
    """For each site the hashes of lines on over ``ratio`` of its pages and at least ``min_pages``.

    Long lines need ``LONG_RATIO`` only, of pages that differ in the rest; these have to be a
    quarter of all pages with the line.  Without ``count_copies`` short lines are counted on
    pages that differ in the rest, too.  A site has at most ``lines per page / ratio`` lines
    here, however many pages it has.
    """
    own = pages.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("__site"), F.col(text).alias("__text"))
    totals = own.groupBy("__site").agg((F.count("*") if count_copies else F.count_distinct(
        F.xxhash64("__text"))).alias("pages"), F.count("*").alias("all_pages"))
    lines = F.array_sort(F.array_distinct(F.transform(
        F.filter(F.split("__text", "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r")) != ""),
        lambda line: F.struct(F.xxhash64(F.substring(F.btrim(line, F.lit(" \t\r")), 1, 16)).alias("start"),
                              _line_hash(line).alias("line"),
                              (F.length(F.btrim(line, F.lit(" \t\r"))) >= LONG_LINE).alias("long")))))
    least, second = (F.coalesce(F.get("lines", F.lit(i))["start"], F.lit(0)) for i in (0, 1))
    often = F.col("n" if count_copies else "n_different")
    return (own.select("__site", lines.alias("lines"))
            .select("__site", least.alias("least"), second.alias("second"), F.explode("lines").alias("own"))
            .select("__site", "own.line", "own.long", F.when(F.col("own.start") == F.col("least"), F.col("second"))
                    .otherwise(F.col("least")).alias("rest"))
            .groupBy("__site", "line", "long", "rest").agg(F.count("*").alias("n"))
            .groupBy("__site", "line", "long").agg(F.sum("n").alias("n"), F.count("*").alias("n_different"))
            .where(F.col("n") >= min_pages).join(totals, "__site")
            .where((often >= min_pages) & (often > ratio * F.col("pages"))
                   | F.col("long") & (F.col("n_different") >= min_pages) & (4 * F.col("n_different") >= F.col("n"))
                   & (F.col("n_different") > LONG_RATIO * F.col("all_pages")))
            .groupBy("__site").agg(F.collect_set("line").alias("__common")))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05,
                     min_pages: int = 5, most_lost: float = 1.0, count_copies: bool = True) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, and ``n_dropped``, their number.

    Lines count as equal without the white space around them; blank lines always stay.  A page
    that would lose more than ``most_lost`` of its characters keeps them all.  Without
    ``count_copies`` a line does not become boilerplate by standing on copies of one page.

    Null texts stay null and empty ones empty, but count as pages.  Pages without a site form
    one of their own.  Repeated rows are pages like others.  A column ``n_dropped`` of
    ``pages`` is replaced.
    """
    checkpoint_dir(pages.sparkSession)
    common = boilerplate_lines(pages, site, text, ratio, min_pages, count_copies).checkpoint()
    if (common.agg(F.sum(F.size("__common"))).first()[0] or 0) <= BROADCAST_LINES:
        common = F.broadcast(common)
    lines = F.split(F.col(text), "\n", -1)
    others = F.filter(lines, lambda line: (F.btrim(line, F.lit(" \t\r")) == "")
                      | ~F.array_contains("__common", _line_hash(line)))
    left = F.array_join("__others", "\n")
    drops = (F.col("__others").isNotNull() & (F.size("__others") < F.size(lines))
             & (F.length(left) >= (1 - most_lost) * F.length(text)))
    columns = [c for c in pages.columns if c != "n_dropped"]
    return (pages.withColumn("__site", F.coalesce(F.col(site).cast("string"), F.lit("")))
            .join(common, "__site", "left")
            .withColumn("__others", F.when(F.col("__common").isNotNull(), others))
            .select(*(F.when(drops, left).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in columns),
                    F.when(drops, F.size(lines) - F.size("__others")).otherwise(0).cast("long").alias("n_dropped")))
