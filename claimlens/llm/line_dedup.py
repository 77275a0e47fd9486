"""Removal of boilerplate lines by how common they are on their own site, with built-in functions only.

For each host, the pages that contain a line are divided by all pages of the
host. A line above the given ratio is navigation, a notice or a footer rather
than content, and is dropped from every page of that host.

Copied content repeats as well. Pages with the same text count once, and pages
made up mostly of repeated lines, as near copies of a story are, don't count at
all: a menu or footer also stands on pages that are mostly their own. Only a line
on most pages of a host is boilerplate whatever these look like.

A host cannot have many such lines: with an average of L different lines a page
and a ratio R there are at most L / R of them. They are kept as one array of
hashes per host and joined to the pages. Line counts are pre-aggregated in each
task, so neither a common line nor a large host gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored
from claimlens.llm.exact_dedup import normalised_text

MAX_RATIO = 0.01
MIN_PAGES = 3
# A line on more than half of a host's pages, and so many at least, needs no page of mostly own text.
EVERYWHERE = 10


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _different_lines(text: Column) -> Column:
    return F.array_distinct(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), lambda x: F.trim(x)))


def _page_counts(pages: DataFrame, line_keys: Column) -> DataFrame:
    """On how many different pages of its host each line is."""
    rows = pages.select("host", "page_key", F.explode(line_keys).alias("line_key")).distinct()
    return rows.groupBy("host", "line_key").agg(F.count("*").alias("pages"))


def boilerplate_lines(docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per host with boilerplate: host, and ``line_keys``, the hashes of its boilerplate lines."""
    pages = docs.select(F.col(host).alias("host"), F.xxhash64(normalised_text(F.col("text"))).alias("page_key"), "text")
    totals = pages.select("host", "page_key").distinct().groupBy("host").agg(F.count("*").alias("host_pages"))
    counts = _page_counts(pages, F.transform(_different_lines(F.col("text")), _line_key)).where(F.col("pages") >= min_pages)
    repeated = stored(
        counts.join(totals, counts["host"].eqNullSafe(totals["host"]))
        .where(F.col("pages") / F.col("host_pages") > max_ratio)
        .groupBy(counts["host"].alias("site"), "host_pages")
        .agg(
            F.collect_list("line_key").alias("repeated"),
            F.collect_list(F.when((F.col("pages") * 2 > F.col("host_pages")) & (F.col("pages") >= EVERYWHERE), F.col("line_key"))).alias("everywhere"),
        ),
        "repeated_lines",
    )
    is_repeated = lambda x: F.array_contains("repeated", _line_key(x))
    length = lambda lines: F.aggregate(lines, F.lit(0), lambda n, x: n + F.char_length(x))
    sorted_out = (
        pages.join(repeated, pages["host"].eqNullSafe(repeated["site"]))
        .select("host", "page_key", "repeated", _different_lines(F.col("text")).alias("lines"))
        .select("host", "page_key", "lines", F.filter("lines", is_repeated).alias("shared"))
        .where((F.size("shared") > 0) & (length(F.col("shared")) * 2 <= length(F.col("lines"))))
    )
    proven = _page_counts(sorted_out, F.transform("shared", _line_key)).where(F.col("pages") >= min_pages)
    found = (
        proven.join(repeated.select("site", "host_pages"), F.col("host").eqNullSafe(F.col("site")))
        .where(F.col("pages") / F.col("host_pages") > max_ratio)
        .select("host", "line_key")
        .union(repeated.select("site", F.explode("everywhere")))
    )
    return found.groupBy("host").agg(F.collect_set("line_key").alias("line_keys"))


def drop_boilerplate(docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` without the boilerplate lines of each host.

    Every input row and column is returned, ``text`` being replaced, followed
    by ``n_lines`` and ``n_dropped``; input columns of those two names are
    replaced as well.

    Lines end at a line feed and are compared without outer blanks. Blank lines
    are never boilerplate. A line must be on more than ``max_ratio`` of a host's
    different pages and on at least ``min_pages`` of them, as one or two pages
    show no pattern. Pages that differ in white space only are the same page. A
    page counts for a line only if repeated lines are at most half of its text,
    unless the line is on most pages of the host. Pages without a host form one host.
    A null text stays null and has no lines. A page may end up with empty text.
    """
    boilerplate = stored(boilerplate_lines(docs, host, max_ratio, min_pages), "boilerplate_lines").select(
        F.struct("host", "line_keys").alias("known")
    )
    # Packing each side into one column keeps input columns of any name apart from ours.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("page"))
    joined = rows.join(boilerplate, F.col("page")[host].eqNullSafe(F.col("known.host")), "left")
    lines = _lines(F.col("page.text"))
    kept = F.when(F.col("known").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(F.col("known.line_keys"), _line_key(x)))
    )
    worked = joined.select("page", lines.alias("lines"), kept.alias("kept"))
    own = {
        "text": F.array_join("kept", "\n"),
        "n_lines": F.coalesce(F.size("lines"), F.lit(0)),
        "n_dropped": F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)),
    }
    columns = [own.pop(c).alias(c) if c == "text" else F.col("page")[c].alias(c) for c in docs.columns if c == "text" or c not in own]
    return worked.select(*columns, *[e.alias(c) for c, e in own.items()])
