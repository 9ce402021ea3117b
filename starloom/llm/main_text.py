"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Prose has many characters per tag and little link text. Each element gets a density score that measures this, and a
density sum over its children. The element with the highest sum contains the article. The lowest density on its path to
the body is the threshold for including additional parts of the article.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import map_chunks
from starloom.llm.corpus import read_table, sanitise_text
from starloom.llm.html_tree import BLOCK_TAGS, Element, parse_html
from starloom.workers import ship_library

_CONTAINER_TAGS = frozenset("article body center div form main td".split())
_LIST_TAGS = frozenset("div dl ol section table ul".split())
_BOX_TAGS = frozenset("article div li section".split())
_BYLINES = frozenset("a b cite div small span strong time".split())
_BYLINE_CHARS, _BYLINE_TAGS = 60, 8
# Additional article parts must reach this fraction of the highest density sum.
_MIN_SHARE = 0.3
_DOMINANT_SHARE = 1 - _MIN_SHARE
# A <div> with a link, or a list with several, is a menu if its link text ratio exceeds this value.
_MAX_LINK_SHARE = 0.75
_MENU_LINKS = 2
# Score multipliers for an <article> containing the page title, and for the title's parent and siblings.
_ARTICLE_BONUS, _TITLE_BONUS = 8, 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row, returning (page_id, url, text, n_chars).

    Blocks appear in document order, separated by blank lines, with whitespace collapsed within each block. Pages are
    parsed in full, however large, deeply nested or malformed. Null html or a page with no article yields an empty
    string. Parts with equal density are all kept. Rows are processed independently, regardless of id or url. Other
    columns are ignored. Empty input returns no rows.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array(map(main_text, chunk.to_pylist()), pa.string()),
            batch,
        )

    extracted_df = pages.select(
        "page_id", "url", extract(sanitise_text("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    page = Page(html)
    blocks = (" ".join(block.split()) for block in page.blocks(page.content()))
    return "\n\n".join(filter(None, blocks))


class Page:
    """A parsed page with per-element counts, densities and density sums, indexed by element number."""

    def __init__(self, html: str):
        self.elements = parse_html(html)
        self._own_chars = [
            sum(
                len(" ".join(child.split()))
                for child in element.children
                if isinstance(child, str)
            )
            for element in self.elements
        ]
        self._mark_furniture()
        self._paragraphs = Counter(
            node.parent
            for node in self.elements
            if node.tag == "p" and not node.is_furniture
        )
        self._comments = self._find_comments()
        self._with_prose = set()
        self._chars, self._link_chars = self._own_chars.copy(), [0] * len(self.elements)
        self._tags, self._link_tags = [0] * len(self.elements), [0] * len(self.elements)
        for element in self.elements[:0:-1]:
            self._add_to_parent(element)
        self._page_link_share = self._link_chars[0] / max(self._chars[0], 1)
        self.density = list(
            map(
                self._composite,
                self._chars,
                self._tags,
                self._link_chars,
                self._link_tags,
            )
        )
        # An element's direct text counts as an additional child.
        self.density_sum = [
            self._composite(chars, 0, 0, 0) for chars in self._own_chars
        ]
        for element in self.elements[1:]:
            self.density_sum[element.parent.number] += self.density[element.number]

    def content(self) -> set[Element]:
        """Return the roots of the subtrees that make up the article."""
        candidates = self._reaching(math.ulp(0))
        if not candidates:
            return set()
        titles = [element for element in candidates if element.tag == "h1"]
        title_parents = [title.parent for title in titles if title.parent.parent]
        bonus = {
            element: _TITLE_BONUS
            for parent in set(title_parents)
            for element in [parent, *parent.child_elements]
        }
        bonus |= {title.article: _ARTICLE_BONUS for title in titles if title.article}
        best = max(
            candidates,
            key=lambda node: self.density_sum[node.number]
            * bonus.get(node.article or node, 1),
        )
        best = self._unwrapped(best)
        threshold = min(self.density[element.number] for element in _path_to_body(best))
        dense_elements = self._reaching(threshold)
        min_density_sum = _MIN_SHARE * self.density_sum[best.number]
        containers = self._containers()
        root = containers[best.number]
        # An image or advert can split an article, so include parts with the same structure as the best one.
        parts = {
            containers[part.number]
            for part in dense_elements
            if self.density_sum[part.number] >= min_density_sum
        }
        parts = {part for part in parts if self._built_alike(part, root)}
        # Include the page's last title if it precedes the article with no menu in between.
        preamble = (
            self.elements[titles[-1].number : min(part.number for part in parts)]
            if titles
            else []
        )
        return (
            parts.union(preamble[:1])
            if sum(element.tag == "a" for element in preamble) < _MENU_LINKS
            else parts
        )

    def blocks(self, content_roots: set[Element]) -> Iterator[str]:
        """Yield the text of each block in the given subtrees, skipping nested boilerplate and menus."""
        stack: list[tuple[Element | str | None, bool]] = [(self.elements[0], False)]
        block: list[str] = []
        while stack:
            node, in_content = stack.pop()
            if node is None:
                yield "".join(block)
                block = []
            elif isinstance(node, str):
                block.append(node if in_content else "")
            else:
                boundary = [(None, False)] if node.tag in BLOCK_TAGS else []
                should_visit = not node.is_furniture and not (
                    in_content and self._is_menu(node)
                )
                in_content = in_content or node in content_roots
                stack += [
                    *boundary,
                    *(
                        (child, in_content)
                        for child in reversed(node.children)
                        if should_visit
                    ),
                    *boundary,
                ]

    def _mark_furniture(self) -> None:
        """Flag boilerplate elements so that their tags are counted but their text is not.

        A form or an element with a boilerplate-like class is flagged unless it wraps a title, a paragraph and most of
        the page's text.
        """
        chars = self._own_chars.copy()
        inner_tags = [{element.tag} & {"h1", "p"} for element in self.elements]
        for element in self.elements[:0:-1]:
            if not element.is_furniture:
                chars[element.parent.number] += chars[element.number]
                inner_tags[element.parent.number] |= inner_tags[element.number]
        for element in self.elements[1:]:
            wraps_article = (
                len(inner_tags[element.number]) == 2
                and 2 * chars[element.number] > chars[0]
            )
            element.is_furniture |= element.parent.is_furniture or (
                element.looks_like_furniture and not wraps_article
            )
            if element.is_furniture:
                self._own_chars[element.number] = 0

    def _find_comments(self) -> set[Element]:
        """Detect user comments: siblings with the same structure that start with a short, non-heading byline."""
        sibling_groups = defaultdict(list)
        for candidate in (
            element for element in self.elements if element.tag in _BOX_TAGS
        ):
            child_tags = tuple(child.tag for child in candidate.child_elements)
            if len(child_tags) > 1 and child_tags[0] in _BYLINES:
                first, second, *_ = candidate.child_elements
                has_few_tags = second.number - first.number <= _BYLINE_TAGS
                if (
                    has_few_tags
                    and 0
                    < sum(self._own_chars[first.number : second.number])
                    <= _BYLINE_CHARS
                ):
                    sibling_groups[
                        candidate.parent, candidate.classes, child_tags
                    ].append(candidate)
        return {
            candidate
            for group in sibling_groups.values()
            if len(group) > 1
            for candidate in group
        }

    def _add_to_parent(self, element: Element) -> None:
        """Add an element's counts to its parent's. User comments are penalised as link text."""
        index = element.number
        parent_index = element.parent.number
        if element.tag == "a" or element in self._comments:
            self._link_chars[index] = self._chars[index]
        elif element in self._with_prose or (
            element.tag == "p" and 2 * self._link_chars[index] < self._chars[index]
        ):
            self._with_prose.add(element.parent)
        self._chars[parent_index] += self._chars[index]
        self._link_chars[parent_index] += self._link_chars[index]
        self._tags[parent_index] += self._tags[index] + 1
        self._link_tags[parent_index] += self._link_tags[index] + (element.tag == "a")

    def _composite(
        self, chars: int, tags: int, link_chars: int, link_tags: int
    ) -> float:
        if chars == link_chars:
            return 0.0
        tags = max(tags, 1)
        noise = (
            chars / (chars - link_chars) * link_chars + self._page_link_share * chars
        )
        # Adding 1 in both logarithms keeps the density finite and positive on a page without links.
        purity = math.log(1 + chars / max(link_chars, 1) * tags / max(link_tags, 1))
        return chars / tags * purity / math.log(math.log(1 + noise + math.e))

    def _reaching(self, threshold: float) -> list[Element]:
        """Return the elements that meet the density threshold and whose ancestors all meet it too."""
        reachable: dict[Element | None, None] = {None: None}
        for element in self.elements:
            if (
                element.parent in reachable
                and self.density[element.number] >= threshold
            ):
                reachable[element] = None
        return list(reachable)[1:]

    def _unwrapped(self, wrapper: Element) -> Element:
        """Return the child container with paragraphs that dominates the density sum, or else the wrapper itself.

        This excludes the content surrounding a short article. A wrapper with its own paragraphs is never unwrapped.
        """
        if wrapper in self._paragraphs:
            return wrapper
        candidates = (
            child
            for child in wrapper.children
            if child in self._paragraphs and child.tag in _CONTAINER_TAGS
        )
        best = max(
            candidates,
            key=lambda child: self.density_sum[child.number],
            default=wrapper,
        )
        return (
            best
            if self.density_sum[best.number]
            > _DOMINANT_SHARE * self.density_sum[wrapper.number]
            else wrapper
        )

    def _containers(self) -> list[Element]:
        """Map each element (paragraph, list, section or embedded block) to the container of the text it belongs to."""
        title_parents = {
            element.parent for element in self.elements if element.tag == "h1"
        }
        containers = self.elements[:1]
        for element in self.elements[1:]:
            is_embedded = element.parent.parent and element.parent in self._paragraphs
            is_standalone = element.tag in _CONTAINER_TAGS and not is_embedded
            is_container = is_standalone or (
                element in title_parents and element in self._paragraphs
            )
            containers.append(
                element.article
                or (element if is_container else containers[element.parent.number])
            )
        return containers

    def _built_alike(self, left: Element, right: Element) -> bool:
        signatures = [
            (element.tag, element.classes, element in self._paragraphs)
            for element in (left, right)
        ]
        return signatures[0] == signatures[1] and bool(
            left.classes or left.parent is right.parent
        )

    def _is_menu(self, element: Element) -> bool:
        if element.tag not in _LIST_TAGS or element in self._with_prose:
            return False
        index = element.number
        min_links = 1 if element.tag == "div" else _MENU_LINKS
        is_mostly_links = self._link_chars[index] > _MAX_LINK_SHARE * self._chars[index]
        return self._link_tags[index] >= min_links and is_mostly_links


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
