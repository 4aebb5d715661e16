"""Content priors for a page's lines, derived from markup before text-to-tag ratios are applied.

Lines are grouped into regions, and each line gets a prior that weights its ratio:

* 0 in elements with a boilerplate tag or role, in link lists, and in user comments that follow
  the main text.
* ``UNLIKELY`` in blocks with a boilerplate class or id, before the title, and outside a declared
  article. Classes and ids of inline elements are ignored.
* ``DOUBTFUL`` after a menu that follows the highest-scoring region.
"""

import re
from collections import Counter
from collections.abc import Iterator
from enum import Enum
from itertools import accumulate, groupby

from soundshelf.llm.html_lines import CONTAINER_TAGS, HEADING_TAGS, Block, Page

UNLIKELY, DOUBTFUL = 0.02, 0.5
MENU_LINKS = 3
BYLINE_WORDS = 12

# Tags and ARIA roles that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search "
    "toolbar".split()
)
# Class and id tokens that indicate boilerplate, article content, or generic layout containers.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright dialog disclaimer foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CONTAINER_WORDS = set(
    "area articles bar block body bottom box buttons container form icons inner item items left "
    "links list main outer panel posts primary right secondary section site slot stories text "
    "top unit wrap wrapper".split()
)
_COMMENT_TAGS = {"article", "div", "li", "section"}
_STATE_CLASS = re.compile("(?:has|with|no|tag|category)[-_]")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader'?s?'? |user |leave a )?"
    r"(comments?|repl(y|ies)|kommentare|commentaires|comentarios)( \(\d+\))?:?"
)


class _BoilerplateLabel(Enum):
    """Why an element is labelled as boilerplate. The last two can also match page wrappers."""

    BY_DEFINITION = 0
    BY_NAME = 1
    BY_PART_OF_NAME = 2
    FORM = 3


class Layout:
    """The per-line ``priors`` and ``regions`` of a page, and its title's line index, ``start``.

    A region is identified by a container's block index. It covers the lines directly inside that
    container and inside similar siblings.
    """

    def __init__(self, page: Page):
        self._lines, self._blocks = page
        self.tags = [self._blocks[line.block].tag for line in self._lines]
        self._labels = self._find_labels()
        self._weigh_labels()
        if self._declared_article(titled=True) is None and self._clear_wrapper():
            self._weigh_labels()
        self._drop_menus()
        self._drop_remarks()
        article_idx = self._declared_article(titled=True) or self._declared_article(
            titled=False
        )
        self.regions = self._find_regions(article_idx)
        self.start = self._weigh_places(article_idx)

    def _find_labels(self) -> dict[int, _BoilerplateLabel]:
        labels = {}
        in_article = [False] * len(self._blocks)
        for block_idx, block in enumerate(self._blocks):
            is_inside = (
                in_article[block.parent]
                or is_article_block(block)
                or self._opens_text(block)
            )
            in_article[block_idx] = is_inside
            if label := _classify_boilerplate(block, is_inside):
                labels[block_idx] = label
        return labels

    def _opens_text(self, block: Block) -> bool:
        """Return whether a header directly precedes text in a container below the page top."""
        parent = self._blocks[block.parent]
        if block.tag != "header" or parent.first == 0 or parent.end == block.end:
            return False
        return not any(
            line.is_link for line in self._lines[block.end - 1 : block.end + 1]
        )

    def _weigh_labels(self) -> None:
        """Set priors from labels, and record each block's nearest labelled ancestor or self."""
        weights, self._labelled = [1.0] * len(self._blocks), [0] * len(self._blocks)
        for block_idx, block in enumerate(self._blocks):
            if label := self._labels.get(block_idx):
                by_name = label in (
                    _BoilerplateLabel.BY_NAME,
                    _BoilerplateLabel.BY_PART_OF_NAME,
                )
                weights[block_idx] = weights[block.parent] * UNLIKELY * by_name
                self._labelled[block_idx] = block_idx
            elif not _is_main(block):
                weights[block_idx] = weights[block.parent]
                self._labelled[block_idx] = self._labelled[block.parent]
        self.priors = [weights[line.block] for line in self._lines]

    def _clear_wrapper(self) -> bool:
        """Unlabel a form or partial name match if it is the best candidate for the article."""
        prose_chars, title_score = Counter(), Counter()
        for line, tag in zip(self._lines, self.tags):
            owner = self._labelled[line.block]
            prose_chars[owner] += line.prose_chars
            title_score[owner] = max(
                title_score[owner], (tag in HEADING_TAGS) + (tag == "h1")
            )
        candidates = {0}
        for block_idx, label in self._labels.items():
            is_weak_label = label in (
                _BoilerplateLabel.BY_PART_OF_NAME,
                _BoilerplateLabel.FORM,
            )
            if (
                is_weak_label
                and self._labelled[self._blocks[block_idx].parent] in candidates
            ):
                candidates.add(block_idx)
        best = wrapper = max(
            sorted(candidates), key=lambda i: prose_chars[i] * 4 ** title_score[i]
        )
        while wrapper:
            del self._labels[wrapper]
            wrapper = self._labelled[self._blocks[wrapper].parent]
        return best > 0

    def _drop_menus(self) -> None:
        def is_menu_item(line_idx: int) -> bool:
            line = self._lines[line_idx]
            tag = self.tags[line_idx]
            is_data_cell = tag in ("td", "th") and line.inline.count("a") == 1
            return line.is_link and tag != "h1" and not is_data_cell

        for is_link_run, run in groupby(range(len(self._lines)), is_menu_item):
            run = list(run)
            if (
                is_link_run
                and sum(self._lines[i].inline.count("a") for i in run) >= MENU_LINKS
            ):
                self._drop(run[0], run[-1] + 1)

    def _drop_remarks(self) -> None:
        """Drop user comments: trailing blocks that start with a comments heading or a byline."""
        offsets, byline_blocks = self._prose_before(), {}
        for block in self._boxes_after_text():
            parent_end = self._blocks[block.parent].end
            heading_match = _COMMENTS_HEADING.fullmatch(self._lines[block.first].text)
            if (
                heading_match
                and block.tag in HEADING_TAGS
                and self._blocks[block.parent].first < block.first
            ):
                self._drop(block.first, parent_end)
            elif block.tag not in _COMMENT_TAGS or block.end == block.first + 1:
                continue
            elif heading_match and (
                offsets[parent_end] == offsets[block.end] or block.tag == "div"
            ):
                self._drop(block.first, block.end)
            elif self._is_byline(block.first):
                byline_blocks.setdefault((block.parent, block.tag), []).append(block)
        h1_counts = list(accumulate((tag == "h1" for tag in self.tags), initial=0))
        for (parent, _), blocks in byline_blocks.items():
            first, end = blocks[0].first, blocks[-1].end
            n_chars = offsets[end] - offsets[first]
            n_chars_after = offsets[self._blocks[parent].end] - offsets[end]
            # A single block with a byline may be the article itself, under its author's name.
            is_comment = (
                len(blocks) > 1 or n_chars < offsets[first] and n_chars_after < n_chars
            )
            if is_comment and h1_counts[first] == h1_counts[end]:
                for block in blocks:
                    self._drop(block.first, block.end, headed=True)

    def _boxes_after_text(self) -> Iterator[Block]:
        """Yield the blocks that follow the last paragraph of their surrounding text."""
        pairs = enumerate(zip(self.tags, self.priors))
        text_lines = [
            i for i, (tag, prior) in pairs if tag not in HEADING_TAGS and prior == 1
        ]
        paragraphs = (i for i in text_lines if self.tags[i] == "p")
        last_paragraph = {
            self._blocks[self._lines[i].block].parent: i for i in paragraphs
        }
        last_paragraph.setdefault(0, text_lines[0] if text_lines else len(self.tags))
        for block_idx, block in enumerate(self._blocks):
            last_paragraph.setdefault(block_idx, last_paragraph[block.parent])
            if last_paragraph[block.parent] < block.first < block.end:
                yield block

    def _is_byline(self, line_idx: int) -> bool:
        """Return whether a line is short, is not a sentence, and has author or time markup."""
        line = self._lines[line_idx]
        if (
            self.tags[line_idx] in HEADING_TAGS
            or not self.priors[line_idx]
            or line.text[-1] in ".?!"
        ):
            return False
        n_name_tags = sum(tag in ("a", "b", "cite", "strong") for tag in line.inline)
        is_dated = len(line.inline) > 1 or any(map(str.isdigit, line.text))
        has_attribution = (
            "time" in line.inline
            or n_name_tags
            and (is_dated or line.text.endswith("says:"))
        )
        return bool(has_attribution) and line.text.count(" ") < BYLINE_WORDS

    def _drop(self, first: int, end: int, headed: bool = False) -> None:
        """Zero the priors of a line range, and of a subheading that introduces only that range."""
        if first and self.tags[first - 1] in HEADING_TAGS - {"h1"}:
            parent = self._blocks[self._blocks[self._lines[first - 1].block].parent]
            first -= headed or end >= parent.end or self.tags[end] in HEADING_TAGS
        self.priors[first:end] = [0.0] * (end - first)

    def _declared_article(self, titled: bool) -> int | None:
        """Return the index of the best ``article`` block, falling back to a main element.

        The block must have a title and text if ``titled``, and most of the page's prose otherwise.
        """
        offsets = self._prose_before()
        is_title = (
            tag == "h1" and prior == 1 for tag, prior in zip(self.tags, self.priors)
        )
        h1_counts = list(accumulate(is_title, initial=0))

        def is_candidate(block: Block) -> bool:
            if not titled:
                return offsets[block.end] - offsets[block.first] > offsets[-1] / 2
            return (
                block.end - block.first
                > h1_counts[block.end] - h1_counts[block.first]
                > 0
            )

        candidates = [
            (
                block.tag == "article",
                offsets[block.end] - offsets[block.first],
                -block_idx,
            )
            for block_idx, block in enumerate(self._blocks)
            if (block.tag == "article" or _is_main(block)) and is_candidate(block)
        ]
        return -max(candidates)[2] if candidates else None

    def _find_regions(self, article_idx: int | None) -> list[int]:
        block_regions = [0] * len(self._blocks)
        region_by_key = {}
        for block_idx, block in enumerate(self._blocks):
            parent_region = block_regions[block_idx] = block_regions[block.parent]
            is_paragraph = not block.holds_blocks and (
                block.tag == "td" or not block.attrs
            )
            if block_idx in self._labels or block_idx == article_idx:
                block_regions[block_idx] = block_idx
            elif (
                block.tag in CONTAINER_TAGS
                and not is_paragraph
                and parent_region != article_idx
            ):
                sibling_key = (
                    block.tag == "section" or block.attrs.get("class") or -block_idx
                )
                block_regions[block_idx] = region_by_key.setdefault(
                    (parent_region, block.tag, sibling_key), block_idx
                )
        return [block_regions[line.block] for line in self._lines]

    def _weigh_places(self, article_idx: int | None) -> int:
        """Downweight lines outside the main region, and return the index of its title or start.

        The main region is the declared article, or else the highest-scoring one (first on ties).
        """
        scores = Counter()
        for line, region, prior in zip(self._lines, self.regions, self.priors):
            scores[region] += prior * line.prose_chars**2 / max(1, line.tags)
        main_region = (
            max(scores, key=scores.get) if article_idx is None else article_idx
        )
        region_lines = [
            i for i, region in enumerate(self.regions) if region == main_region
        ]
        region_lines = (
            [i for i in region_lines if self.priors[i]] or region_lines or [0]
        )
        title_idx = self._title_of(region_lines)
        start = region_lines[0] if title_idx is None else title_idx
        if title_idx is not None or article_idx is not None:
            self._lower(0, min(start, region_lines[0]), UNLIKELY)
        if article_idx is None:
            menus = (
                i
                for i in range(region_lines[-1], len(self.priors))
                if self.priors[i] == 0
            )
            self._lower(next(menus, len(self.priors)), len(self.priors), DOUBTFUL)
        else:
            main_end = end = self._blocks[article_idx].end
            # An article with only a title and a lead may continue in the enclosing main element.
            if sum(self.tags[i] not in HEADING_TAGS for i in region_lines) == 1:
                main_end = max(
                    [end, *(b.end for b in self._blocks[:article_idx] if _is_main(b))]
                )
            self._lower(end, main_end, DOUBTFUL)
            self._lower(main_end, len(self.priors), UNLIKELY)
        return start

    def _title_of(self, region_lines: list[int]) -> int | None:
        """Find a region's first ``h1``, or the nearest preceding one with no menu in between."""
        for line_idx in region_lines:
            if self.tags[line_idx] == "h1":
                return line_idx
        for line_idx in reversed(range(region_lines[0])):
            if self.tags[line_idx] == "h1" and self.priors[line_idx] == 1:
                return line_idx
            if self._lines[line_idx].is_link and self.priors[line_idx] == 0:
                if not self._labelled[self._lines[line_idx].block]:
                    break
        return None

    def _lower(self, first: int, end: int, factor: float) -> None:
        self.priors[first:end] = [prior * factor for prior in self.priors[first:end]]

    def _prose_before(self) -> list[int]:
        """Return prefix sums of prose characters, counting only lines with a prior of 1."""
        sizes = (
            line.prose_chars * (prior == 1)
            for line, prior in zip(self._lines, self.priors)
        )
        return list(accumulate(sizes, initial=0))


def is_article_block(block: Block) -> bool:
    """Return whether a block's tag, role, class or id marks it as all or part of an article."""
    has_article_name = any(
        _ARTICLE_WORDS.intersection(name) for name in _tokenize_class_and_id(block)
    )
    return has_article_name or block.tag in ("article", "section") or _is_main(block)


def _is_main(block: Block) -> bool:
    return "main" in (block.tag, block.attrs.get("role"))


def _tokenize_class_and_id(block: Block) -> list[list[str]]:
    """Split each class name and the id into tokens, skipping ids that are only section anchors."""
    if not block.attrs or block.tag in ("body", "html", "main"):
        return []
    names, id_ = (block.attrs.get("class") or "").split(), block.attrs.get("id") or ""
    if block.tag not in HEADING_TAGS and (block.tag != "section" or id_ == "comments"):
        names.append(id_)
    names = (name for name in names if not _STATE_CLASS.match(name))
    return [
        parts
        for name in names
        if (parts := [p.lower() for p in _NAME_PART.findall(name)])
    ]


def _classify_boilerplate(block: Block, in_article: bool) -> _BoilerplateLabel | None:
    # A header inside an article contains its title, so it is not boilerplate.
    exempt = {"header"} if in_article else set()
    if (
        block.tag in _BOILERPLATE_TAGS - exempt
        or block.attrs.get("role") in _BOILERPLATE_ROLES
    ):
        return _BoilerplateLabel.BY_DEFINITION
    # Match on the last non-container token: "comment" in comment-list, "history" in social-history.
    names = [
        [part for part in name if part not in _CONTAINER_WORDS]
        for name in _tokenize_class_and_id(block)
    ]
    if any(
        name and name[-1] in _BOILERPLATE_WORDS and name[-1] not in exempt
        for name in names
    ):
        is_full_match = all(
            part in _BOILERPLATE_WORDS for name in names for part in name
        )
        return (
            _BoilerplateLabel.BY_NAME
            if is_full_match
            else _BoilerplateLabel.BY_PART_OF_NAME
        )
    return _BoilerplateLabel.FORM if block.tag == "form" else None
