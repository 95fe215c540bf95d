"""Parse HTML directory listings into file names and URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.markup import decode_entities
from isotach.sources.tasks import columns_except

# Matches the rest of a tag. A quoted attribute value may contain a closing angle bracket.
TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""


def extract_listing_names(
    pages_df: DataFrame, skip_head: int = 2, skip_tail: int = 2
) -> DataFrame:
    """Replace ``html`` with an array of ``names`` in page order, dropping pages with no entries.

    Each name is the untrimmed text of a row's first cell in the page's first table. By default the
    first two rows (header, parent link) and last two (horizontal rule, footer) are skipped.
    """
    table_rows = F.regexp_extract_all(
        _extract_first_element("table", F.col("html")),
        F.lit(_build_element_pattern("tr")),
    )
    entry_count = F.greatest(F.size("rows") - skip_head - skip_tail, F.lit(0))
    entry_rows = F.slice("rows", skip_head + 1, entry_count)
    cell_texts = F.transform(
        entry_rows,
        lambda row: F.regexp_replace(
            _extract_first_element("td", row), f"<{TAG_REST}", ""
        ),
    )
    names = F.array_remove(F.transform(cell_texts, decode_entities), "")
    # Unlike a filter on the names, explode drops empty pages without parsing them twice.
    non_empty_names = F.explode(
        F.filter(F.array(names), lambda page_names: F.size(page_names) > 0)
    ).alias("names")
    return pages_df.withColumn("rows", table_rows).select(
        *columns_except(pages_df, "html"), non_empty_names
    )


def explode_listing_names(listing_df: DataFrame) -> DataFrame:
    """Explode :func:`extract_listing_names` into one row per name, with ``pos`` and ``file_url``."""
    entries_df = listing_df.select(
        "*", F.posexplode("names").alias("pos", "name")
    ).drop("names")
    return entries_df.withColumn("file_url", F.concat("url", "name"))


def listing_entries(
    pages_df: DataFrame, skip_head: int = 2, skip_tail: int = 2
) -> DataFrame:
    """Build the manifest: one row per listing entry, with the page's other columns."""
    return explode_listing_names(extract_listing_names(pages_df, skip_head, skip_tail))


def _build_element_pattern(tag: str) -> str:
    """Build a regex that matches an element up to its next end tag, ignoring unclosed elements.

    Each match starts where the previous one ended and never backtracks, so a page of unclosed rows
    is scanned once rather than once per row.
    """
    start_tag = rf"{tag}(?=[\s/>])"
    end_tag = rf"/{tag}\s*>"
    return rf"(?i)\G(?:[^<]++|<(?!{start_tag}))*+<{start_tag}{TAG_REST}((?:[^<]++|<(?!{end_tag}))*+)<{end_tag}"


def _extract_first_element(tag: str, markup: Column) -> Column:
    return F.regexp_extract(markup, _build_element_pattern(tag), 1)
