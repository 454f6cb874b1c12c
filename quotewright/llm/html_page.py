"""Parse an HTML page into text blocks and the element subtrees that contain them."""

import re
from collections import Counter
from collections.abc import Iterable, Set
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none""",
    re.IGNORECASE,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")

# HTML tags grouped by layout role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | frozenset(
    """address article blockquote caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)


class Subtree(NamedTuple):
    """A block element spanning text blocks [`first`, `end`). `digest` is a hash of its tags and text."""

    digest: int
    tag: str
    furniture: bool
    first: int
    end: int


class Page:
    """A parsed HTML page. Accepts any string, including unclosed, doubly closed or truncated tags."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._mostly_links: list[bool] = []
        self._open: list[tuple[str, bool, int]] = []
        self._open_counts: Counter[str] = Counter(a=0)
        # One entry for the page root and each open block element: its tag, then its text and child digests.
        self._contents: list[list[str]] = [[""]]
        self._words: list[str] = []
        self._link_chars = self._muted = 0

        parts = iter(
            _MARKUP.split(
                _OVERLONG_REFERENCE.sub("&#65533", html).removeprefix(
                    "\N{BYTE ORDER MARK}"
                )
            )
        )
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5, strict=True):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._end(self._open[-1][0])
        self._end_block()

    def main_text(
        self, common_digests: Set[int], fixed_digests: Set[int]
    ) -> tuple[str, int]:
        """Return the main text, one block per line, and the number of site template blocks.

        Subtrees in `common_digests` are removed outside the selected <article> or <main> element.
        Those in `fixed_digests` are removed inside it as well.
        """
        main_indices, template_count = self._main_blocks(common_digests, fixed_digests)
        return "\n".join(self.blocks[i] for i in main_indices), template_count

    def outline(self) -> tuple[int, int, int, list[tuple[int, int]]]:
        """Return the title digest, main text digest, main text length and subtree sizes, based on markup alone.

        Each distinct subtree is listed as its digest and its main text length, excluding nested subtrees.
        """
        main_indices, _ = self._main_blocks(set(), set())
        sizes = [0] * len(self.blocks)
        for i in main_indices:
            sizes[i] = len(self.blocks[i])
        sizes = [0, *accumulate(sizes)]
        chars_by_digest: Counter[int] = Counter()
        outermost: list[tuple[int, int]] = []
        for tree in self.subtrees:
            size = sizes[tree.end] - sizes[tree.first]
            chars_by_digest[tree.digest] += size
            while outermost and outermost[-1][0] >= tree.first:
                chars_by_digest[tree.digest] -= outermost.pop()[1]
            outermost.append((tree.first, size))
        is_title = self._within("h1")
        title_digest = _digest(self.blocks[i] for i in main_indices if is_title[i])
        return (
            title_digest,
            _digest(self.blocks[i] for i in main_indices),
            sizes[-1],
            sorted(chars_by_digest.items()),
        )

    def _main_blocks(self, common: Set[int], fixed: Set[int]) -> tuple[list[int], int]:
        is_boilerplate = self._furniture()
        article = self._marked_article(is_boilerplate)
        is_template = self._covered(
            tree for tree in self.subtrees if tree.digest in common
        )
        if article:
            inner = self._covered(
                tree for tree in self.subtrees if tree.digest in fixed
            )[article.first : article.end]
            # An article that repeats in full is republished content, not part of the template.
            is_template[article.first : article.end] = (
                [False] * len(inner) if all(inner) else inner
            )
            main_indices = [
                i
                for i in range(article.first, article.end)
                if not (is_template[i] or is_boilerplate[i])
            ]
        else:
            drop_flags = zip(
                is_template, is_boilerplate, self._mostly_links, strict=True
            )
            main_indices = self._under_heading([not any(flags) for flags in drop_flags])
        return main_indices, sum(is_template)

    def _furniture(self) -> list[bool]:
        """Flag blocks marked up as boilerplate, exempting main content wrappers and article titles."""
        sizes = [0, *accumulate(map(len, self.blocks))]
        content_counts = [0, *accumulate(self._within("h1", "main"))]

        def wraps_content(tree: Subtree) -> bool:
            has_most_text = 2 * (sizes[tree.end] - sizes[tree.first]) > sizes[-1]
            return (
                tree.tag != "header"
                and has_most_text
                and content_counts[tree.end] > content_counts[tree.first]
            )

        is_boilerplate = self._covered(
            tree for tree in self.subtrees if tree.furniture and not wraps_content(tree)
        )
        title_flags = zip(
            self._within("h1"), self._within("article", "main"), strict=True
        )
        return [
            marked and not all(flags)
            for marked, flags in zip(is_boilerplate, title_flags, strict=True)
        ]

    def _marked_article(self, boilerplate: list[bool]) -> Subtree | None:
        """Select the best <article> or <main>, preferring a title, then a non-teaser <article>, then more text."""
        sizes = [
            0,
            *accumulate(
                len(block) * (not skip)
                for block, skip in zip(self.blocks, boilerplate, strict=True)
            ),
        ]
        title_counts = [0, *accumulate(self._within("h1"))]

        def score(tree: Subtree) -> tuple[bool, bool, int]:
            size = sizes[tree.end] - sizes[tree.first]
            has_title = title_counts[tree.end] > title_counts[tree.first]
            return (
                has_title,
                tree.tag == "article" and (has_title or 2 * size > sizes[-1]),
                size,
            )

        candidates = [
            tree
            for tree in self.subtrees
            if tree.tag in ("article", "main") and score(tree)[2]
        ]
        return max(candidates, key=score, default=None)

    def _under_heading(self, usable: list[bool]) -> list[int]:
        """Return the usable block indices of the smallest element with a title and most of the usable text.

        Falls back to the whole page if no element qualifies.
        """
        sizes = [
            0,
            *accumulate(
                len(block) * ok for block, ok in zip(self.blocks, usable, strict=True)
            ),
        ]
        title_counts = [
            0,
            *accumulate(map(all, zip(self._within("h1"), usable, strict=True))),
        ]
        candidate_ranges = (
            range(tree.first, tree.end)
            for tree in self.subtrees
            if 0
            < title_counts[tree.end] - title_counts[tree.first]
            < tree.end - tree.first
            and 2 * (sizes[tree.end] - sizes[tree.first]) > sizes[-1]
        )
        return [i for i in next(candidate_ranges, range(len(usable))) if usable[i]]

    def _within(self, *tags: str) -> list[bool]:
        return self._covered(tree for tree in self.subtrees if tree.tag in tags)

    def _covered(self, subtrees: Iterable[Subtree]) -> list[bool]:
        depth_deltas = [0] * (len(self.blocks) + 1)
        for tree in subtrees:
            depth_deltas[tree.first] += 1
            depth_deltas[tree.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._contents[-1][0]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            is_boilerplate = tag in _BOILERPLATE_TAGS or _is_boilerplate(attributes)
            self._contents.append([tag])
        elif tag in ("br", "hr"):
            self._end_block()
            return
        elif tag in _IGNORED_TAGS or (tag != "a" and attributes.endswith("/")):
            return
        else:
            is_boilerplate = tag in _CONTROL_TAGS or _is_boilerplate(attributes)
            self._muted += is_boilerplate
        self._open.append((tag, is_boilerplate, len(self.blocks)))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, is_boilerplate, first = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag not in _BLOCK_TAGS:
                self._muted -= is_boilerplate
                continue
            self._end_block()
            if len(content := self._contents.pop()) > 1:
                digest = _digest(content)
                self._contents[-1].append(str(digest))
                self.subtrees.append(
                    Subtree(digest, closed_tag, is_boilerplate, first, len(self.blocks))
                )

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._words.append(unescape(text))
            if self._open_counts["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._words:
            if block := " ".join("".join(self._words).split()):
                self.blocks.append(block)
                self._contents[-1].append(block)
                self._mostly_links.append(
                    2 * self._link_chars > len(block) and self._contents[-1][0] != "h1"
                )
            self._words, self._link_chars = [], 0


def _digest(parts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode()) >> 1


def _is_boilerplate(attributes: str) -> bool:
    if not attributes:
        return False
    parts = (
        part.lower()
        for names in _NAME_ATTRIBUTES.findall(attributes)
        for part in _NAME_PARTS.findall(names)
    )
    return not _BOILERPLATE_NAMES.isdisjoint(parts) or bool(_HIDDEN.search(attributes))
