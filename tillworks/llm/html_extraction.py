"""Main-text extraction that removes boilerplate by diffing each page against its nearest URL.

Pages on the same host with similar paths share a template, so lines that appear in both in the same
order are treated as boilerplate. Only line hashes are sorted by URL; the HTML is never shuffled.
"""

from __future__ import annotations

from itertools import takewhile
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillworks.llm.alignment import longest_common_subsequence
from tillworks.llm.grouping import ROW_KEY, broadcast_if_small, row_key
from tillworks.llm.html_lines import ARTICLE, PAGE, Line, parse_lines
from tillworks.llm.tasks import map_rows, text_or_empty
from tillworks.scratch import SaveFn, intermediates, materialize

MAX_LINK_DENSITY = 0.5
_URL_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]*)[^/?#]*([^#]*)"
_URL_SORT_COLUMNS = ["host", "path", *ROW_KEY]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_template_lines`` for each input row.

    Each page's lines are aligned with those of the nearest page on the same host, and shared lines
    are removed. Markup heuristics cover what diffing cannot: boilerplate that varies between pages,
    such as ads and comments, is removed based on its tags and names, or because it is outside the
    marked article. Paragraphs inside a marked article are kept even if the neighbour quotes them. A
    neighbour that contains all of a page's lines is treated as a duplicate, and the neighbour on
    the other side is used instead.

    ``text`` is the remaining lines joined by newlines, and is empty for null or empty HTML. A page
    with no host, or the only page on its host, is extracted using markup alone. Rows that share an
    id are treated as separate pages, and identical rows get identical results. Other columns are
    ignored.
    """
    lines = map_rows(
        pages,
        lambda page: ([line.text for line in _extract_candidate_lines(page)],),
        "lines array<string>",
        [text_or_empty("html")],
        [*row_key("page_id", "url", "html"), "page_id", "url"],
    )
    template_df = broadcast_if_small(
        _find_template_lines(pages), 48 + 4 * F.size("template")
    )
    template_indices = F.coalesce("template", F.array().cast("array<int>"))
    content_indices = F.array_except(
        F.transform("lines", lambda _, i: i), template_indices
    )
    return lines.join(template_df, ROW_KEY, "left").select(
        "page_id",
        "url",
        F.array_join(
            F.transform(content_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.size(template_indices).cast("long").alias("n_template_lines"),
    )


def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return the indices of the template lines found by diffing, for each page that has any."""
    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1))
    path = F.regexp_extract(text_or_empty("url"), _URL_PATTERN, 2)
    outlines_df = map_rows(
        pages.filter(host != ""),
        _build_outline,
        "lines array<long>, is_protected array<boolean>",
        [text_or_empty("html")],
        [host.alias("host"), path.alias("path"), *row_key("page_id", "url", "html")],
    )
    with intermediates(pages.sparkSession) as save:
        row_num = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("path"))
        deduped_df = (
            outlines_df.filter(F.size("lines") > 0)
            .withColumn("copy", row_num)
            .filter("copy = 1")
        )
        diffs_df = map_rows(
            _with_adjacent_pages(deduped_df.drop("copy"), save),
            _diff_against_neighbours,
            "template array<int>",
            ["path", "lines", "is_protected", "neighbours"],
            ROW_KEY,
        )
        return materialize(diffs_df.filter(F.size("template") > 0))


def _with_adjacent_pages(outlines_df: DataFrame, save: SaveFn) -> DataFrame:
    """Add ``neighbours``: the previous and next page on the same host, ordered by path.

    Pages are range-partitioned so a large host spans many tasks. Each partition's first and last
    page are copied to the adjacent partitions, making the result independent of the boundaries.
    """
    partitioned_df = save(
        outlines_df.repartitionByRange(*_URL_SORT_COLUMNS).withColumn(
            "range", F.spark_partition_id()
        )
    )
    page = F.struct(*outlines_df.columns)
    bounds_df = partitioned_df.groupBy("range").agg(
        F.min(page).alias("first"), F.max(page).alias("last")
    )
    overlap_df = bounds_df.selectExpr("first.*", "range - 1").union(
        bounds_df.selectExpr("last.*", "range + 1")
    )

    window = Window.partitionBy("range", "host").orderBy(*_URL_SORT_COLUMNS)
    adjacent_pages = [
        offset_fn(F.struct("path", "lines")).over(window)
        for offset_fn in (F.lag, F.lead)
    ]
    return (
        partitioned_df.withColumn("is_lent", F.lit(False))
        .union(overlap_df.withColumn("is_lent", F.lit(True)))
        .withColumn("neighbours", F.array_compact(F.array(*adjacent_pages)))
        .filter("NOT is_lent")
    )


def _extract_candidate_lines(page: str) -> list[Line]:
    """Return the lines of the innermost marked zone and its headline, excluding link lists."""
    lines = [
        line
        for line in parse_lines(page)
        if _is_protected(line) or line.link_share <= MAX_LINK_DENSITY
    ]
    zone = max((line.zone for line in lines), default=PAGE)
    zone_lines = [line for line in lines if line.zone == zone]
    if any(line.is_headline for line in zone_lines):
        return zone_lines
    preceding_lines = takewhile(lambda line: line.zone < zone, lines)
    return [line for line in preceding_lines if line.is_headline][-1:] + zone_lines


def _is_protected(line: Line) -> bool:
    return line.zone == ARTICLE and line.is_prose


def _build_outline(page: str) -> tuple[list[int], list[bool]]:
    lines = _extract_candidate_lines(page)
    hashes = [xxh3_64_intdigest(line.text.encode()) - 2**63 for line in lines]
    return hashes, [_is_protected(line) for line in lines]


def _diff_against_neighbours(
    path: str, lines: list[int], is_protected: list[bool], neighbours: list[dict]
) -> tuple[list[int]]:
    for neighbour in sorted(
        neighbours, key=lambda page: -len(commonprefix([path, page["path"]]))
    ):
        shared_indices = longest_common_subsequence(lines, neighbour["lines"])
        if len(shared_indices) < len(lines):
            return ([i for i in shared_indices if not is_protected[i]],)
    return ([],)
