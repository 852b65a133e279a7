"""Main text extraction from web pages by site template removal.

Each element's subtree is hashed, Spark counts the pages containing each hash per host and per
section of a host, and subtrees that are frequent in either scope are removed from its pages. This
needs no site-specific rules. It can't detect content that varies between pages, such as reader
comments or a rare advert, or anything on a host with very few pages. Such content is still removed
if the page's own markup identifies it as boilerplate.
"""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import to_python_values, with_computed_columns
from catchment.llm.frames import (
    join_results,
    broadcast_if_small,
    row_key,
    sanitize_text,
    temp_column_name,
)
from catchment.llm.html_outline import TextBlock, Element, Outline
from catchment.llm.url_filter import url_host, url_path
from catchment.sources.scratch import materialize, scratch_scope


class TemplateThreshold(NamedTuple):
    """Minimum count and fraction of a host's or section's pages for a subtree to be template."""

    pages: int
    share: float


OUTSIDE_CONTENT_THRESHOLD = TemplateThreshold(3, 0.005)

# Articles quote each other, so the threshold is much higher inside the main content.
INSIDE_CONTENT_THRESHOLD = TemplateThreshold(8, 0.6)


def extract_main_text(
    pages: DataFrame,
    around_story: TemplateThreshold = OUTSIDE_CONTENT_THRESHOLD,
    within_story: TemplateThreshold = INSIDE_CONTENT_THRESHOLD,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add ``text`` and the removed block counts ``n_template_blocks`` and ``n_furniture_blocks``.

    Character references are decoded, whitespace is collapsed, and blocks are trimmed and joined
    with single spaces. Pages with the same main content are counted once, so an article served at
    many URLs isn't mistaken for template and duplicate rows have no effect. Pages without a host
    have no template. A null, empty or textless page yields an empty string, and malformed markup is
    parsed on a best-effort basis. A section is the set of pages on a host that share their first
    path segment, such as ``/fr``.
    """
    join_key = row_key(page_id, url, html)
    with scratch_scope() as keep:
        with_host_df = pages.filter(url_host(F.col(url)) != "")
        scoped_df = with_host_df.select(
            join_key, _url_scopes(F.col(url)), sanitize_text(html)
        )
        schema = "story long, subtrees array<long>"
        hashed_df = with_computed_columns(
            scoped_df.toDF("key", "scopes", "html"),
            _hash_subtrees,
            schema,
            F.col("html"),
        )
        templates = keep(
            _find_template_subtrees(
                materialize(hashed_df.drop("html")), around_story, within_story
            )
        )

    template_col = temp_column_name()
    joined_df = join_results(pages, join_key, templates.toDF("key", template_col))
    template_hashes = F.coalesce(template_col, F.array().cast("array<long>"))
    schema = "text string, n_template_blocks int, n_furniture_blocks int"
    return with_computed_columns(
        joined_df, _extract_content, schema, sanitize_text(html), template_hashes
    ).drop(template_col)


def _url_scopes(url: Column) -> Column:
    """Return an array of the URL's host and section."""
    host = url_host(url)
    return F.array(
        host, F.concat_ws("/", host, F.regexp_extract(url_path(url), "^/([^/]*)", 1))
    )


def _find_template_subtrees(
    hashed_df: DataFrame,
    around_story: TemplateThreshold,
    within_story: TemplateThreshold,
) -> DataFrame:
    """Return ``key, subtrees``: each page's subtree hashes that are template in either scope."""
    scoped_df = hashed_df.withColumn("scope", F.explode("scopes"))
    occurrences_df = scoped_df.select(
        "key", "scope", "story", F.explode("subtrees").alias("subtree")
    )
    distinct_page_count = F.count_distinct("story")
    scope_counts_df = materialize(
        scoped_df.groupBy("scope").agg(distinct_page_count.alias("scope_pages"))
    )
    min_pages, min_share = (
        F.when(F.col("subtree") % 2 == 1, inside).otherwise(outside)
        for inside, outside in zip(within_story, around_story)
    )
    frequent_df = materialize(
        occurrences_df.groupBy("scope", "subtree")
        .agg(distinct_page_count.alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(scope_counts_df, "scope")
        .filter(F.col("pages") >= min_share * F.col("scope_pages"))
        .select("scope", "subtree")
    )
    matched_df = occurrences_df.join(
        broadcast_if_small(frequent_df), ["scope", "subtree"]
    )
    return matched_df.groupBy("key").agg(F.collect_set("subtree").alias("subtrees"))


def _hash_subtrees(pages: pa.Array) -> tuple[list, list]:
    content_hashes, subtree_hashes = [], []
    for page in map(_Page, to_python_values(pages)):
        content = " ".join(block.text for block in page.prose)
        content_hashes.append(xxhash.xxh3_64_intdigest(content.encode()) >> 1)
        subtree_hashes.append(list(set(page.subtrees.values())))
    return content_hashes, subtree_hashes


def _extract_content(pages: pa.Array, templates: pa.Array) -> list:
    results = []
    for page, template_hashes in zip(
        map(_Page, to_python_values(pages)), to_python_values(templates)
    ):
        removed = page.deleted_with(set(template_hashes.tolist()))
        n_non_template = sum(block.element not in removed for block in page.blocks)
        content_texts = [
            block.text for block in page.prose if block.element not in removed
        ]
        results.append(
            (
                " ".join(content_texts),
                len(page.blocks) - n_non_template,
                n_non_template - len(content_texts),
            )
        )
    return list(zip(*results))


class _Page(Outline):
    """A parsed page, with non-boilerplate blocks in ``prose`` and element hashes in ``subtrees``.

    The lowest bit of each hash is set if the element is part of the main content.
    """

    def __init__(self, html: str):
        super().__init__(html)
        self.prose = self._prose()
        content_elements = self._story()
        self.subtrees = {
            element: element.hash >> 2 << 1 | (element in content_elements)
            for element in self.elements[1:]
            if element.characters
        }

    def deleted_with(self, template_hashes: set[int]) -> set[Element]:
        return self._under(
            lambda element: self.subtrees.get(element) in template_hashes
        )

    def _prose(self) -> list[TextBlock]:
        boilerplate = self._furniture()
        blocks = [block for block in self.blocks if block.element not in boilerplate]
        if any(
            element.in_article
            for element in self.elements
            if element not in boilerplate
        ):
            return [block for block in blocks if block.element.in_article]
        main_blocks = [block for block in blocks if block.element.in_main]
        return main_blocks or self._with_headline(
            [block for block in blocks if not block.is_links]
        )

    def _furniture(self) -> set[Element]:
        """Return the boilerplate elements.

        A name such as "has-sidebar" is ignored on a wrapper that contains the only main content
        and most of the text.
        """
        explicit = self._under(lambda element: element.is_furniture)
        suspected = self._under(
            lambda element: element in explicit or element.seems_furniture
        )
        content_elements = [
            e
            for e in self.elements
            if (e.in_main or e.tag == "h1") and e not in explicit
        ]
        total_chars = sum(
            len(block.text) for block in self.blocks if block.element not in explicit
        )
        wrappers = (
            _path(content_elements[0])
            if content_elements and suspected.issuperset(content_elements)
            else []
        )
        exempt = {
            element for element in wrappers if 2 * element.characters > total_chars
        }
        return self._under(
            lambda e: e in explicit or (e.seems_furniture and e not in exempt)
        )

    def _with_headline(self, blocks: list[TextBlock]) -> list[TextBlock]:
        """Return the blocks of the smallest subtree containing the headline and the main element.

        This is the fallback for pages that don't mark up their main content. Siblings with the
        same classes are included as continuations.
        """
        headline = next(
            (block.element for block in blocks if block.element.tag == "h1"), None
        )
        if not headline:
            return blocks
        ancestors = set(_path(headline.parent))
        root = next(
            element
            for element in _path(_find_main_element(blocks))
            if element in ancestors
        )
        content_elements = self._under(
            lambda e: e is root
            or (e.parent is root.parent and "" != e.classes == root.classes)
        )
        return [block for block in blocks if block.element in content_elements]

    def _story(self) -> set[Element]:
        """Return the marked-up main content, plus the main element's subtree and ancestors."""
        main_element = _find_main_element(self.prose)
        return self._under(lambda e: e.in_main or e is main_element).union(
            _path(main_element)
        )

    def _under(self, is_root: Callable[[Element], bool]) -> set[Element]:
        matched = set()
        for element in self.elements:
            if element.parent in matched or is_root(element):
                matched.add(element)
        return matched


def _find_main_element(blocks: list[TextBlock]) -> Element | None:
    """Return the element with the most text, counting its own and that of its child paragraphs."""
    char_counts = Counter()
    for text, element, _ in blocks:
        char_counts[element.parent if element.tag == "p" else element] += len(text)
    return max(char_counts, key=char_counts.get, default=None)


def _path(element: Element | None) -> list[Element]:
    """Return an element and its ancestors, ending at the root."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path
