"""Main-text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013 and 2016).

Blocks of the same kind share a path of tags and classes from the root. Content paths have a lot of text and
punctuation, both in total and per block. These ratios are fused, then smoothed across similar paths and across
document order, so that a title, lead paragraph or table benefits from the score of the article it belongs to.

Tags and class names are only hints. They damp the smoothing at their element, and a boilerplate class name is
overridden when the ratios show that the element holds the article. Pages are processed independently, with no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import slice_text_batches
from gaugeline.llm.frames import sanitize_text

# Every alternative can also terminate at the end of the input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) (?:>|\Z)
        | [!?/][^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_PUNCTUATION = re.compile("[.,;:!?、。，；：！？،؟।]")

# HTML elements grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol "
    "p pre summary table tbody tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and ARIA roles that mark main content and non-main content, respectively.
_MAIN_LANDMARKS = {"article", "main"}
_OTHER_LANDMARKS = set(
    "alert alertdialog aside banner complementary contentinfo dialog footer menu nav navigation search".split()
)
# Class name tokens that suggest adverts and general boilerplate, respectively.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts anzeige publicidad publicite sponsor sponsored "
    "werbung".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comentario comentarios comment commentaire commentaires comments consent "
    "cookie cookies copyright disclaimer discussion foot footer form gdpr header kommentar kommentare masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share "
    "sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
# Class name prefixes that describe a layout or topic rather than the element itself, e.g. has-sidebar, tag-social.
_QUALIFIERS = {"category", "has", "is", "layout", "no", "tag", "with", "without"}

# Ratio multipliers for paths inside a main landmark, and for blocks between the headline and the last prose block.
_LANDMARK_GAIN, _ENCLOSED_GAIN = 30.0, 4.0
# Fraction of a ratio that smoothing propagates across a container boundary and across a main landmark boundary.
_ACROSS_CONTAINER, _ACROSS_LANDMARK = 0.3, 0.01


def _tokenize_names(names: str) -> set[str]:
    token_lists = (re.findall("[a-z]+", name) for name in names.split())
    return {
        token
        for tokens in token_lists
        if not _QUALIFIERS.intersection(tokens[:1])
        for token in tokens
    }


@dataclass(eq=False, repr=False)
class _Path:
    """A tag path from the root to a block element, with aggregate statistics for all blocks at that path."""

    parent: "_Path | None" = None
    tag: str = ""
    in_main: bool = False
    is_landmark: bool = False
    is_excluded: bool = False
    is_suspect: bool = False
    steps: dict = field(default_factory=dict)
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    def step(self, tag: str, role: str, names: str) -> "_Path":
        """Return the child path for an element, creating it if needed."""
        if (tag, role, names) not in self.steps:
            is_landmark = bool(_MAIN_LANDMARKS & {tag, role})
            is_excluded = self.is_excluded or bool(_OTHER_LANDMARKS & {tag, role})
            # A header inside an article is content, not boilerplate.
            hints = (_tokenize_names(names) | {tag}) - (
                {"header"} if self.in_main else set()
            )
            in_main = self.in_main or is_landmark
            is_suspect = bool(hints & _BOILERPLATE_WORDS)
            self.steps[tag, role, names] = _Path(
                self, tag, in_main, is_landmark, is_excluded, is_suspect
            )
        return self.steps[tag, role, names]

    def unlinked_share(self) -> float:
        """Return the fraction of text outside links. Headlines count in full, as they often link to their own page."""
        return 1.0 if self.tag == "h1" else max(0.0, 1 - self.linked / self.length)

    def fused_ratio(self) -> float:
        """Combine total and per-block text length and punctuation counts into a single score."""
        length = self.length * self.unlinked_share()
        features = (
            length,
            length / self.blocks,
            1 + self.punctuation,
            1 + self.punctuation / self.blocks,
        )
        return math.sqrt(math.prod(features))


class _Element(NamedTuple):
    tag: str
    path: _Path
    block_depth: int
    linked: bool
    unseen: bool


def _create_child_element(
    parent: _Element, depth: int, tag: str, raw_attrs: str
) -> _Element:
    attrs = {
        name: "".join(values) for name, *values in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    is_hidden = (
        parent.unseen
        or tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    names = (
        re.sub(r"\d+", "", f"{attrs.get('class', '')} {attrs.get('id', '')}")
        if attrs
        else ""
    )
    if tag not in _BLOCK_TAGS:
        is_advert = tag not in ("html", "body") and bool(
            _tokenize_names(names) & _ADVERT_WORDS
        )
        return _Element(
            tag,
            parent.path,
            parent.block_depth,
            parent.linked or "href" in attrs,
            is_hidden or is_advert,
        )
    return _Element(
        tag,
        parent.path.step(tag, attrs.get("role", ""), names.strip()),
        depth,
        parent.linked,
        is_hidden,
    )


def _iter_text_runs(html: str) -> Iterator[tuple[_Element, str] | None]:
    """Yield each run of visible text with its enclosing element, and None at each block boundary."""
    stack = [_Element("", _Path(), 0, False, False)]
    open_tags = Counter()

    def close_tag(tag: str) -> None:
        while (closed_tag := stack.pop().tag) != tag:
            open_tags[closed_tag] -= 1
        open_tags[tag] -= 1

    parts = _MARKUP.split(html)
    for i in range(0, len(parts), 5):
        if parts[i] and not stack[-1].unseen:
            yield stack[-1], parts[i]
        if i + 1 == len(parts) or not parts[i + 3]:
            continue
        is_end_tag, tag, raw_attrs, prev_element = (
            parts[i + 2],
            parts[i + 3].lower(),
            parts[i + 4],
            stack[-1],
        )
        if tag == "br":
            yield prev_element, " "
        elif is_end_tag:
            if open_tags[tag]:
                close_tag(tag)
        else:
            implied_end_tags = (
                ("p", *_IMPLIED_END_TAGS.get(tag, "").split())
                if tag in _BLOCK_TAGS
                else ()
            )
            while (block_tag := stack[stack[-1].block_depth].tag) in implied_end_tags:
                close_tag(block_tag)
            if tag not in _VOID_TAGS and not (
                tag in _HIDDEN_TAGS and raw_attrs.endswith("/")
            ):
                stack.append(
                    _create_child_element(stack[-1], len(stack), tag, raw_attrs)
                )
                open_tags[tag] += 1
        if tag in _BLOCK_TAGS or stack[-1].path is not prev_element.path:
            yield None
    yield None


def _unescape_html(text: str) -> str:
    """Decode character references; a numeric reference too long to be valid becomes a replacement character."""
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text


def _extract_blocks(html: str) -> list[tuple[_Path, str]]:
    """Return the text blocks outside excluded landmarks in document order, adding each to its path's statistics."""
    blocks, runs = [], []
    for run in _iter_text_runs(html):
        if run:
            runs.append((run[0], _unescape_html(run[1])))
        elif runs:
            path, text = runs[0][0].path, " ".join(
                "".join(text for _, text in runs).split()
            )
            if text and not path.is_excluded:
                path.blocks += 1
                path.length += len(text)
                path.linked += sum(
                    len(text.strip()) for element, text in runs if element.linked
                )
                path.punctuation += len(_PUNCTUATION.findall(text))
                blocks.append((path, text))
            runs = []
    return blocks


def _with_ancestors(paths: Iterable[_Path]) -> list[_Path]:
    """Return the given paths and all their ancestors, deduplicated, with parents before children."""
    visited = {}
    for path in paths:
        unvisited = []
        while path and path not in visited:
            unvisited.append(path)
            path = path.parent
        visited |= dict.fromkeys(reversed(unvisited))
    return list(visited)


def _aggregate_subtrees(
    tree: list[_Path],
    values: Mapping[_Path, float],
    edge_weights: Mapping[_Path, float],
) -> Counter:
    """Sum ``values`` over each path's subtree, scaling each child's total by its edge weight (1 by default)."""
    totals = Counter(values)
    for path in reversed(tree[1:]):
        totals[path.parent] += edge_weights.get(path, 1) * totals[path]
    return totals


def _find_boilerplate_paths(fused_ratios: Mapping[_Path, float]) -> set[_Path]:
    """Return the paths at or below an element whose name suggests boilerplate, unless it wraps the article.

    An element wraps the article if it contains the page's first main landmark. On a page without one, it must hold
    most of the fused ratio, span several blocks and contain a headline if the page has any.
    """
    tree = _with_ancestors(fused_ratios)
    boilerplate = set()
    subtree_ratios = _aggregate_subtrees(tree, fused_ratios, {})
    block_counts = _aggregate_subtrees(
        tree, {path: path.blocks for path in fused_ratios}, {}
    )
    landmark_ancestors = set(
        _with_ancestors([path for path in tree if path.is_landmark][:1])
    )
    headline_ancestors = set(
        _with_ancestors(path for path in fused_ratios if path.tag == "h1") or tree
    )
    for path in tree:
        is_dominant = (
            path in headline_ancestors
            and block_counts[path] > 1
            and 2 * subtree_ratios[path] > subtree_ratios[tree[0]]
        )
        wraps_article = (
            path in landmark_ancestors if landmark_ancestors else is_dominant
        )
        if path.parent in boilerplate or (path.is_suspect and not wraps_article):
            boilerplate.add(path)
    return boilerplate


def _boost_main_landmarks(
    fused_ratios: Mapping[_Path, float], tree: list[_Path]
) -> dict[_Path, float]:
    """Boost the ratios inside main landmarks, and again inside the innermost landmark containing the headline."""
    lead_paths = sorted(
        (path for path in fused_ratios if path.in_main),
        key=lambda path: path.tag != "h1",
    )[:1]
    article_paths = set(
        [path for path in _with_ancestors(lead_paths) if path.is_landmark][-1:]
    )
    for path in tree:
        if path.parent in article_paths:
            article_paths.add(path)
    return {
        path: ratio * _LANDMARK_GAIN ** (path.in_main + (path in article_paths))
        for path, ratio in fused_ratios.items()
    }


def _smooth_ratios(fused_ratios: Mapping[_Path, float]) -> dict[_Path, float]:
    """Propagate each path's ratio to every other path, decaying it at each container boundary between them."""
    tree = _with_ancestors(fused_ratios)
    child_counts = Counter(path.parent for path in tree)
    edge_weights = {}
    for path in tree[1:]:
        # An element that is its parent's only content just wraps the same text, so it is not a boundary.
        is_boundary = (
            path.tag in _CONTAINER_TAGS
            and not path.in_main
            and (child_counts[path.parent] > 1 or path.parent.blocks)
        )
        edge_weights[path] = (
            _ACROSS_LANDMARK
            if path.is_landmark
            else _ACROSS_CONTAINER if is_boundary else 1.0
        )
    smoothed = _aggregate_subtrees(
        tree, _boost_main_landmarks(fused_ratios, tree), edge_weights
    )
    for path in tree[1:]:
        smoothed[path] += edge_weights[path] * (
            smoothed[path.parent] - edge_weights[path] * smoothed[path]
        )
    return {path: smoothed[path] * path.unlinked_share() for path in fused_ratios}


def _trim_to_article(paths: list[_Path], prose_paths: set[_Path]) -> list[_Path]:
    """Slice document-ordered block paths from the headline (or else the first prose block) to the last prose block."""
    prose_indices = [i for i, path in enumerate(paths) if path in prose_paths]
    headline_indices = (
        i for i in range(prose_indices[0], -1, -1) if paths[i].tag == "h1"
    )
    return paths[next(headline_indices, prose_indices[0]) : prose_indices[-1] + 1]


def extract_page_text(html: str, threshold: float) -> str:
    """Return the text of a page's content blocks, separated by blank lines."""
    blocks = _extract_blocks(html.removeprefix("\N{BYTE ORDER MARK}"))
    paths = [path for path, _ in blocks]
    fused_ratios = {path: path.fused_ratio() for path in dict.fromkeys(paths)}
    boilerplate = _find_boilerplate_paths(fused_ratios)
    ratios = _smooth_ratios(
        {path: ratio for path, ratio in fused_ratios.items() if path not in boilerplate}
    )
    if not (max_ratio := max(ratios.values(), default=0.0)):
        return ""
    enclosed_counts = Counter(
        _trim_to_article(
            paths,
            {path for path in ratios if ratios[path] >= min(threshold, 1) * max_ratio},
        )
    )
    gains = {
        path: 1 + (_ENCLOSED_GAIN - 1) * enclosed_counts[path] / path.blocks
        for path in ratios
    }
    content_paths = {
        path for path in ratios if gains[path] * ratios[path] >= threshold * max_ratio
    }
    return "\n\n".join(text for path, text in blocks if path in content_paths)


def extract_main_text(pages_df: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Return ``page_id``, ``url``, the article's ``text`` and its ``n_chars`` for each row of ``pages_df``.

    A path is content if its smoothed ratio is at least ``threshold`` times the page's maximum. Content blocks have
    their character references decoded and whitespace collapsed, and are joined by blank lines in document order.

    Null or empty ``html``, or a page with only boilerplate, gives an empty string. Pages are parsed in full, however
    long, deeply nested or malformed. Tied paths are all kept, duplicate rows are preserved, null ids and URLs are
    passed through, and other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = [
                extract_page_text(html, threshold) for html in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    source_df = pages_df.select("page_id", "url", sanitize_text("html").alias("text"))
    return source_df.mapInArrow(extract_batches, source_df.schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )
