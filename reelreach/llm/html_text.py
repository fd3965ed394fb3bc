"""Main text extraction from web pages using tag path ratios.

Article paragraphs share a tag path that holds long, punctuated text, whereas menus and teasers have short,
link-heavy text on their paths (Wu, Li, Hu and Wu, 2013). Each page is processed independently, in four
steps:

1. Aggregate text length and punctuation counts per path.
2. Combine the totals and per-block averages into one score, down-weighting paths that the markup
   identifies as boilerplate or places outside the article.
3. Smooth scores across neighbouring paths, so that headings, lists and quotes are kept with the
   surrounding paragraphs.
4. Select the paths that reach a given fraction of the maximum score.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from reelreach.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Tags and class, id or role tokens that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Names such as "has-sidebar" describe the layout and do not indicate boilerplate.
_LAYOUT_NAMES = frozenset({"has", "no", "with", "without"})
_ARTICLE_TAGS = frozenset({"article", "main"})
# Elements that structure text within an article. Others, such as div, may start unrelated content.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th thead tr ul".split()
)
# Score multipliers for paths outside the article elements, for paths outside the headline's container (when the
# page has no article element), and for each hop between containers.
_OUTSIDE_ARTICLE_WEIGHT = 0.02
_OUTSIDE_HEADLINE_WEIGHT = 0.1
_DECAY = 0.3


def with_main_text(
    pages_df: DataFrame,
    threshold: float = 0.5,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add a column with each page's `extract_main_text` result, without a shuffle. Null HTML gives an empty string."""

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py() or "", threshold) for html in html_batch],
            pa.string(),
        )

    return pages_df.withColumn(output_col, extract(make_valid_utf8(html_col)))


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the text of the blocks whose path scores at least ``threshold`` times the maximum score.

    Blocks are joined in document order, separated by blank lines. The entire page is parsed regardless of
    length, nesting depth or malformed markup. Character references are decoded, and whitespace within a block
    is collapsed to single spaces. Tied paths are all kept. A boilerplate-only page returns an empty string.
    """
    paths, blocks = parse_blocks(html)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    scores = {path: _content_score(group) for path, group in blocks_by_path.items()}
    weights = _markup_weights(paths, scores)
    smoothed = _smooth_scores(
        paths, {path: score * weights[path] for path, score in scores.items()}
    )
    min_score = threshold * max(smoothed.values())
    selected_paths = {
        path
        for path, group in blocks_by_path.items()
        if weights[path] and not _is_link_list(group)
    }
    selected_paths = {
        path for path in selected_paths if smoothed[path] >= min_score > 0
    }
    return "\n\n".join(block.text for block in blocks if block.path in selected_paths)


def _content_score(blocks: list[Block]) -> float:
    """Return the weighted geometric mean of a path's total and per-block non-link text length and punctuation count."""
    length = sum(len(block.text) - block.linked for block in blocks)
    punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        length**0.6
        * (length / len(blocks)) ** 0.2
        * punct_count**0.15
        * (punct_count / len(blocks)) ** 0.05
    )


def _is_link_list(blocks: list[Block]) -> bool:
    mostly_links = 2 * sum(block.linked for block in blocks) > sum(
        len(block.text) for block in blocks
    )
    return mostly_links and blocks[0].path.tag not in HEADING_TAGS


def _markup_weights(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Return a markup-based weight per path: 0 for boilerplate, a small value outside the article, otherwise 1."""
    # A page-level wrapper is not boilerplate just because it is a form or has a name like "sidebar-left".
    wrappers = set()
    for path in reversed(paths[1:]):
        if path in wrappers or path.tag in ("main", "h1"):
            wrappers.add(path.parent)

    boilerplate, article_paths = set(), set()
    for path in paths[1:]:
        in_article = path.parent in article_paths
        is_page_header = not in_article and (
            path.tag == "header" or path.names - {"site", "page"} == {"header"}
        )
        has_hint = path.tag == "form" or (
            path.names & _BOILERPLATE_NAMES and not path.names & _LAYOUT_NAMES
        )
        is_boilerplate = (
            path.tag in _BOILERPLATE_TAGS - {"form"}
            or is_page_header
            or (has_hint and path not in wrappers)
        )
        if is_boilerplate or path.parent in boilerplate:
            boilerplate.add(path)
        elif in_article or path.tag in _ARTICLE_TAGS:
            article_paths.add(path)
    outside_weight = _OUTSIDE_ARTICLE_WEIGHT
    if not any(scores.get(path) for path in article_paths):
        article_paths, outside_weight = (
            _find_headline_paths(paths, scores.keys() - boilerplate),
            _OUTSIDE_HEADLINE_WEIGHT,
        )
    return {
        path: (
            0.0
            if path in boilerplate
            else 1.0 if path in article_paths else outside_weight
        )
        for path in paths
    }


def _find_headline_paths(
    paths: list[TagPath], text_paths: set[TagPath]
) -> set[TagPath]:
    """Return the paths in the nearest container holding both an ``h1`` and body text, or all paths if none exists."""
    body_paths = {path for path in text_paths if path.tag not in HEADING_TAGS}
    headline_ancestors = {path for path in text_paths if path.tag == "h1"}
    container_paths = set()
    for path in reversed(paths):
        if path in body_paths:
            body_paths.add(path.parent)
            container_paths |= headline_ancestors & {path}
        elif path in headline_ancestors:
            headline_ancestors.add(path.parent)
    for path in paths:
        if path.parent in container_paths:
            container_paths.add(path)
    return container_paths or set(paths)


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate maximum scores up and down the path tree, multiplying by `_DECAY` at each hop between containers."""
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * _edge_weight(path, upward=True)
        )
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path], smoothed[path.parent] * _edge_weight(path, upward=False)
        )
    return smoothed


def _edge_weight(path: TagPath, upward: bool) -> float:
    """Return the fraction of a score that propagates between a path and its parent."""
    # Decay scores leaving a cell, since sibling cells in a layout table may hold unrelated content.
    if path.tag in _TEXT_TAGS and not (upward and path.tag == "td"):
        return 1.0
    return (
        1.0
        if path.parent.tag == "article" or (path.tag == "section" and not path.names)
        else _DECAY
    )
