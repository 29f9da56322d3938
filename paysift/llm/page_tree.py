"""Parse a web page into an element tree with text runs as leaves, and extract per-node features.

Every block element is a node. An inline or unknown element is a node only if its name marks it as boilerplate,
such as an advert or notice. It then splits the surrounding text into runs without ending the block.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np

from paysift.llm.page_names import CONTENT, HINT, PART_WORDS, parts_named

# Elements that start a new text block, grouped by role.
TAG_GROUPS = {
    "paragraph": "p pre blockquote dd dt figcaption caption address summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li",
    "table": "table thead tbody tfoot tr td th",
    "box": "html body div section center details figure fieldset hr",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form",
}
# Non-content elements are form controls or are never rendered as text. Void elements have no end tag.
NON_CONTENT_TAGS = frozenset(
    "script style title noscript noframes template svg iframe object video audio canvas "
    "button select textarea datalist label".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Classes that common style sheets use for screen-reader-only text.
HIDDEN_CLASSES = frozenset(
    "sr-only screen-reader-text visually-hidden visuallyhidden".split()
)
# Attributes whose values name an element, and attributes specific to advert slots.
NAMING_ATTRIBUTES = frozenset(
    "class role itemprop itemtype data-component data-testid".split()
)
ADVERT_ATTRIBUTES = frozenset(
    "data-ad data-ad-client data-ad-slot data-ad-unit".split()
)

_CUES = list(dict.fromkeys(["text", "inline", HINT, *TAG_GROUPS, *PART_WORDS]))
_CUE_BITS = {cue: 1 << index for index, cue in enumerate(_CUES)}
_TAG_CUES = {
    tag: _CUE_BITS[cue] for cue, tags in TAG_GROUPS.items() for tag in tags.split()
}
_ARTICLE_MASK = _CUE_BITS["article"] | _CUE_BITS["main"] | _CUE_BITS[CONTENT]
_BOILERPLATE_MASK = sum(_CUE_BITS[part] for part in PART_WORDS if part != CONTENT)
_HEADING_MASK = _CUE_BITS["title"] | _CUE_BITS["heading"]
_TITLE_PARAGRAPH_MASK = _CUE_BITS["title"] | _CUE_BITS["paragraph"]
# Flags derived from a subtree: an article with a title and paragraphs, and a fully linked heading (typical of teasers).
_STORY = 1 << len(_CUES)
_LINKED_HEADING = 2 << len(_CUES)
_IMPLICITLY_CLOSED_TAGS = {
    tag: tags for tags in (("p",), ("li",), ("dt", "dd"), ("td", "th")) for tag in tags
}
# Truncate references to eight digits: that is already outside the Unicode range, and int() rejects thousands of digits.
_NUMERIC_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _OpenElement(NamedTuple):
    """An entry on the open-element stack. ``block_tag`` is its own tag, or the enclosing block's if it is inline."""

    tag: str
    node: int
    is_silent: bool
    block_tag: str


class PageTree(HTMLParser):
    """A parsed page with nodes in document order, so parents precede their children. Node 0 is the root.

    As in a browser, paragraphs and list items need no end tag, and unmatched or truncated markup is ignored.
    An unclosed link ends with its enclosing element.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents = [0]
        self.cues = [0]
        self.texts = [""]
        self.link_chars = [0]
        self._runs: list[tuple[int, int, str]] = []
        self._open = [_OpenElement("", 0, False, "")]
        self._open_tags = Counter()
        self._run, self._run_links, self._block = [], 0, 0
        self._link_depth, self._in_code = 0, False
        self.feed(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", html))
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_run()

    def blocks(self, keep_mask: list[bool]) -> list[str]:
        """Return the non-empty text blocks formed by the nodes selected in ``keep_mask``."""
        texts = (
            _normalise_block_text(
                raw for _, node, raw in runs if keep_mask[node] or raw.isspace()
            )
            for runs in self._by_block()
        )
        return list(filter(None, texts))

    def holders_of(self, blocks: set[str]) -> list[bool]:
        """Return a mask of the nodes containing text from ``blocks``, matched with or without inline boilerplate."""
        contains_match = [False] * len(self.parents)
        for runs in self._by_block():
            non_inline_mask = [
                not self.cues[self.parents[node]] & _CUE_BITS["inline"]
                for _, node, _ in runs
            ]
            for candidate_runs in (runs, list(compress(runs, non_inline_mask))):
                if (
                    text := _normalise_block_text(raw for _, _, raw in candidate_runs)
                ) and text in blocks:
                    for _, node, _ in candidate_runs:
                        contains_match[node] = True
        for node in range(len(contains_match) - 1, 0, -1):
            contains_match[self.parents[node]] |= contains_match[node]
        return contains_match

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as HTML does. The base class would raise on an unknown SGML keyword."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = bool(attributes) and _is_hidden(tag, attributes)
        if is_block := tag in _TAG_CUES:
            self._end_run()
            if self._open[-1].tag == "p":
                self._close_last()
            if (
                unclosed_tag := self._open[-1].block_tag
            ) in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(unclosed_tag)
        if tag == "br":
            self._run.append(" ")
        if tag == "a":
            is_named_anchor = "href" not in attributes and (
                "name" in attributes or "id" in attributes
            )
            self._link_depth = 0 if is_named_anchor else len(self._open)
        self._in_code |= tag == "code"
        if tag in VOID_TAGS:
            return
        _, node, skip_text, block_tag = self._open[-1]
        cues = (
            0
            if skip_text or is_hidden or tag in NON_CONTENT_TAGS
            else self._cues_of(tag, attributes)
        )
        if cues:
            self._end_run(ends_block=False)
            node = self._add(cues, "", 0)
        if (
            cues
            or is_block
            or tag in NON_CONTENT_TAGS
            or is_hidden
            or self._open_tags[tag]
        ):
            skip_text = skip_text or is_hidden or tag in NON_CONTENT_TAGS
            self._open.append(
                _OpenElement(
                    tag, node, skip_text, tag if is_block or skip_text else block_tag
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        self._in_code &= tag != "code"
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._run.append(data)
            self._run_links += len(data) * (self._link_depth > 0)

    def _cues_of(self, tag: str, attributes: dict[str, str]) -> int:
        """Return the element's cue bitmask, or 0 if it is not a node.

        Inline names are ignored inside code, where a class such as ``comment`` is only syntax highlighting.
        """
        if tag in _TAG_CUES:
            return _TAG_CUES[tag] | _extract_name_cues(tag, attributes)
        cues = (
            0
            if self._in_code or self._open_tags["pre"]
            else _extract_name_cues(tag, attributes)
        )
        return (
            cues | _CUE_BITS["inline"]
            if cues & _BOILERPLATE_MASK & ~(0 if "-" in tag else _CUE_BITS["header"])
            else 0
        )

    def _close_last(self) -> str:
        tag, node, _, _ = self._open[-1]
        if tag in _TAG_CUES or node != self._open[-2].node:
            self._end_run(ends_block=tag in _TAG_CUES)
        self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self, ends_block: bool = True) -> None:
        if raw := "".join(self._run):
            text = " ".join(raw.split())
            node = (
                self._add(_CUE_BITS["text"], text, min(self._run_links, len(text)))
                if text
                else 0
            )
            self._runs.append((self._block, node, raw))
            self._run, self._run_links = [], 0
        self._block += ends_block

    def _by_block(self) -> list[list[tuple[int, int, str]]]:
        return [list(runs) for _, runs in groupby(self._runs, lambda run: run[0])]

    def _add(self, cues: int, text: str, link_chars: int) -> int:
        self.parents.append(self._open[-1].node)
        self.cues.append(cues)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


def extract_node_features(trees: list[PageTree]) -> np.ndarray:
    """Return one feature row per node, in page order: subtree density, attribute cues, depth and sibling statistics."""
    tree_sizes = [len(tree.parents) for tree in trees]
    root = np.repeat(np.cumsum(tree_sizes) - tree_sizes, tree_sizes)
    parent = np.concatenate([tree.parents for tree in trees]) + root
    node_cues = np.concatenate([tree.cues for tree in trees])
    (
        chars,
        link_chars,
        punct_counts,
        subtree_sizes,
        subtree_cues,
        path_cues,
        nearest_cues,
        depth,
    ) = np.hstack([_compute_node_stats(tree) for tree in trees])
    non_link_chars = chars - link_chars
    link_density = link_chars / (chars + 1)
    page_share = non_link_chars / (non_link_chars[root] + 1)
    n_paragraphs = np.bincount(
        parent, node_cues & _CUE_BITS["paragraph"] > 0, len(node_cues)
    )
    n_children = np.bincount(parent, minlength=len(node_cues))
    cumulative_chars = np.cumsum(chars * (node_cues == _CUE_BITS["text"]))
    cumulative_titles = np.cumsum(node_cues & _CUE_BITS["title"] > 0)
    parent_order = np.argsort(parent, kind="stable")
    sibling_index = np.empty(len(node_cues))
    sibling_index[parent_order] = (
        np.arange(len(node_cues))
        - (np.cumsum(n_children) - n_children)[parent[parent_order]]
    )
    _, sibling_group, group_sizes = np.unique(
        parent << len(_CUES) | node_cues, return_inverse=True, return_counts=True
    )
    contains_title = subtree_cues & _CUE_BITS["title"] > 0
    is_outside_story = (subtree_cues[root] & _STORY > 0) & (
        (path_cues | subtree_cues) & _STORY == 0
    )
    features = [
        *(
            chars,
            chars / subtree_sizes,
            punct_counts / (chars + 1),
            link_density,
            page_share,
            non_link_chars / (non_link_chars[parent] + 1),
        ),
        *(
            depth,
            n_children,
            n_paragraphs,
            (cumulative_chars - cumulative_chars[root]) / (chars[root] + 1),
        ),
        *(
            n_children[parent],
            sibling_index / n_children[parent],
            group_sizes[sibling_group] / n_children[parent],
            n_paragraphs[parent],
        ),
        *(
            link_density[parent],
            page_share[parent],
            page_share[parent[parent]],
            (chars / subtree_sizes)[parent],
        ),
        *(
            cumulative_titles - cumulative_titles[root],
            contains_title,
            contains_title[parent],
            contains_title[parent[parent]],
        ),
        *(
            is_outside_story,
            path_cues & _STORY > 0,
            subtree_cues & _LINKED_HEADING > 0,
            subtree_cues[parent] & _LINKED_HEADING > 0,
        ),
        *(
            cues & _BOILERPLATE_MASK > 0
            for cues in (node_cues, path_cues, nearest_cues, subtree_cues)
        ),
        *(
            cues & _ARTICLE_MASK > 0
            for cues in (
                node_cues,
                path_cues,
                nearest_cues,
                subtree_cues,
                subtree_cues[root],
            )
        ),
        *(
            cues & _CUE_BITS["article"] > 0
            for cues in (path_cues, subtree_cues, subtree_cues[root])
        ),
        *(
            path_cues & _CUE_BITS[cue] > 0
            for cue in ("comments", "header", "sidebar", "form", HINT)
        ),
        *(
            nearest_cues[parent] & _BOILERPLATE_MASK > 0,
            nearest_cues & _BOILERPLATE_MASK == _CUE_BITS["header"],
            subtree_cues[root] & _BOILERPLATE_MASK > 0,
        ),
        *(node_cues & bit > 0 for bit in _CUE_BITS.values()),
    ]
    # Text in an element with no nested blocks is classified with that element, so it inherits the element's
    # features, including its sibling statistics.
    n_child_blocks = np.bincount(
        parent,
        (node_cues & (_CUE_BITS["text"] | _CUE_BITS["inline"]) == 0) & (node_cues > 0),
        len(node_cues),
    )
    use_parent_features = (node_cues == _CUE_BITS["text"]) & (
        n_child_blocks[parent] == 0
    )
    return np.array(features, np.float32).T[
        np.where(use_parent_features, parent, np.arange(len(node_cues)))
    ]


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the element is hidden by an attribute, inline style or class.

    ``aria-hidden`` counts only on links and icons, because it is also set on a whole page behind a dialog.
    """
    return (
        "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or (
            tag != "h1"
            and not HIDDEN_CLASSES.isdisjoint(attributes.get("class", "").split())
        )
        or (tag in ("a", "i") and attributes.get("aria-hidden") == "true")
    )


def _extract_name_cues(tag: str, attributes: dict[str, str]) -> int:
    """Return the cue bitmask derived from the element's attributes and, for a custom element, its tag name.

    Heading ids are ignored because they are only anchors. ``aria-label`` is free text, so it is matched strictly.
    """
    names = [
        name
        for key in NAMING_ATTRIBUTES.intersection(attributes)
        for name in attributes[key].split()
    ]
    parts = set().union(*map(parts_named, [*names, tag] if "-" in tag else names))
    if not ADVERT_ATTRIBUTES.isdisjoint(attributes):
        parts.add("advert")
    if "aria-label" in attributes:
        parts |= parts_named(attributes["aria-label"], may_be_anchor=True) - {CONTENT}
    if "id" in attributes and not _TAG_CUES.get(tag, 0) & _HEADING_MASK:
        parts |= parts_named(
            attributes["id"], may_be_anchor=tag in ("section", "p", "span", "a")
        )
    return sum(_CUE_BITS[part] for part in parts)


def _normalise_block_text(runs: Iterable[str]) -> str:
    return " ".join("".join(runs).split())


def _compute_node_stats(tree: PageTree) -> np.ndarray:
    """Compute each node's subtree totals and cues, path cues, nearest article or boilerplate cues, and depth.

    An element containing a title, paragraphs and most of the page's non-link text is treated as a wrapper,
    so its boilerplate cues, other than ``header``, are not propagated to its descendants.
    """
    parents, n_nodes = tree.parents, len(tree.parents)
    chars = list(map(len, tree.texts))
    link_chars = list(tree.link_chars)
    subtree_sizes = [1] * n_nodes
    subtree_cues = list(tree.cues)
    punct_counts = [text.count(".") + text.count(",") for text in tree.texts]
    for node in range(n_nodes - 1, 0, -1):
        parent, cues = parents[node], tree.cues[node]
        if (
            cues & _CUE_BITS["article"]
            and subtree_cues[node] & _TITLE_PARAGRAPH_MASK == _TITLE_PARAGRAPH_MASK
        ):
            subtree_cues[node] |= _STORY
        if cues & _CUE_BITS["heading"] and link_chars[node] >= chars[node] > 0:
            subtree_cues[node] |= _LINKED_HEADING
        chars[parent] += chars[node]
        link_chars[parent] += link_chars[node]
        punct_counts[parent] += punct_counts[node]
        subtree_sizes[parent] += subtree_sizes[node]
        subtree_cues[parent] |= subtree_cues[node]
    path_cues = [0] * n_nodes
    nearest_cues = [0] * n_nodes
    depth = [0] * n_nodes
    for node in range(1, n_nodes):
        parent, cues = parents[node], tree.cues[node]
        if (
            subtree_cues[node] & _TITLE_PARAGRAPH_MASK == _TITLE_PARAGRAPH_MASK
            and 2 * (chars[node] - link_chars[node]) > chars[0] - link_chars[0]
        ):
            cues &= ~_BOILERPLATE_MASK | _CUE_BITS["header"]
        path_cues[node] = (
            path_cues[parent]
            | cues
            | (subtree_cues[node] & _STORY if cues & _CUE_BITS["article"] else 0)
        )
        nearest_cues[node] = (
            cues & (_ARTICLE_MASK | _BOILERPLATE_MASK) or nearest_cues[parent]
        )
        depth[node] = depth[parent] + 1
    return np.array(
        [
            chars,
            link_chars,
            punct_counts,
            subtree_sizes,
            subtree_cues,
            path_cues,
            nearest_cues,
            depth,
        ],
        np.int64,
    )
