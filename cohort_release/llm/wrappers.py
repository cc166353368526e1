"""Wrapper induction: separate the template shared by a site's pages from each page's main content.

Each page's DOM tree is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched nodes are
inserted (Zhai and Liu, "Web Data Extraction Based on Partial Tree Alignment", 2005). Each wrapper slot then
records the texts found at that position across pages. Constant text is treated as template. Menus, teasers and
ads also vary, so the article is identified as the subtree in which the variable text is concentrated.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import xxhash

from cohort_release.llm.dom import HEADING_TAGS, PROSE_TAGS, Node

# A text is constant if it appears in its slot on at least this fraction of the distinct pages that fill the slot.
CONSTANT_TEXT_THRESHOLD = 0.8
# Plain paragraphs and headings can match by chance, so they need a minimum support of this many pages instead of two.
MIN_PROSE_SUPPORT = 6
# Any other slot holds rotating boilerplate (ads, tips) if this fraction of its texts appear on multiple pages.
ROTATING_TEXT_THRESHOLD = 0.7
# Pages are near-duplicates, and count as one, if they share more than this fraction of their non-template text.
NEAR_DUPLICATE_THRESHOLD = 0.7
# A container holds the article if it has this fraction of the variable text among its siblings.
DOMINANT_TEXT_THRESHOLD = 0.6
# Weight multiplier for a container with the headline and paragraphs or, failing that, an article-like name.
LIKELY_CONTENT_BONUS = 4
# Slots are minor if together they have less than this fraction of the surrounding variable text.
MINOR_TEXT_THRESHOLD = 0.2
# Weight of record lists, such as comments and teasers, relative to body text.
RECORD_WEIGHT = 0.1
# A slot is a menu if its link density is at least this value.
MENU_THRESHOLD = 0.8
# Above this many candidate pairs, siblings are matched to slots by name, which takes linear time.
MAX_ALIGNMENT_PAIRS = 1024


@dataclass(eq=False)
class Slot:
    """A position in the site layout, with statistics on the text found there.

    ``visits`` counts the pages that have the slot, ``pages`` those with text in it, and ``bodies`` those
    where it holds most of the text. Duplicates and near-duplicates count as one page.
    """

    tag: str
    words: frozenset[str]
    children: list[Slot] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    visits: int = 0
    bodies: int = 0
    lists_records: bool = False
    rotates: bool = False
    weight: float = 0.0

    @property
    def is_plain_prose(self) -> bool:
        return self.tag in PROSE_TAGS and not self.words

    @property
    def may_rotate(self) -> bool:
        return (
            not (self.is_plain_prose or self.tag in HEADING_TAGS)
            and 2 * self.bodies < self.pages
        )

    def is_constant(self, text: str) -> bool:
        min_support = MIN_PROSE_SUPPORT if self.is_plain_prose else 2
        return self.texts[text] >= max(
            min_support, CONSTANT_TEXT_THRESHOLD * self.pages
        )

    @property
    def is_menu(self) -> bool:
        return (
            self.tag not in HEADING_TAGS
            and self.link_chars >= MENU_THRESHOLD * self.chars
        )


def main_texts(
    pages: Sequence[Node], template: Mapping[int, bool] | None = None
) -> list[str]:
    """Induce a wrapper from pages of the same site and return each page's article, one block per line.

    ``template`` supplies site-wide boilerplate. It maps the hash of a text and its path to ``True`` if the
    text is constant, or ``False`` if it is rotating.
    """
    wrapper = Wrapper(pages, template)
    return [wrapper.extract(page) for page in pages]


class Wrapper:
    def __init__(
        self, pages: Sequence[Node], template: Mapping[int, bool] | None = None
    ):
        self._site_constants, self._site_stock = _find_template_matches(template, pages)
        self._root = Slot("body", frozenset())
        self._slot_of: dict[Node, Slot] = {}
        unique_pages = {}
        for page in pages:
            self._merge(self._root, page, _match_trees(self._root, page)[1])
            unique_pages[
                tuple(
                    (self._slot_of[node], text)
                    for node in page.walk()
                    for _, text in node.blocks
                )
            ] = page
        # Count duplicates and near-duplicates once, or their article would be mistaken for template text.
        page_groups = self._near_copies(list(unique_pages.values()))
        for group in page_groups:
            self._count(group)
        body_by_page = {page: body for page in pages if (body := self._body(page))}
        self._bodies = set(body_by_page.values())
        for group in page_groups:
            for slot in {
                self._slot_of[body_by_page[page]]
                for page in group
                if page in body_by_page
            }:
                slot.bodies += 1
        for slot in set(self._slot_of.values()):
            if slot.pages >= MIN_PROSE_SUPPORT and slot.may_rotate:
                recurring_count = sum(
                    count for count in slot.texts.values() if count > 1
                )
                slot.rotates = (
                    recurring_count >= ROTATING_TEXT_THRESHOLD * slot.texts.total()
                )
        self._weigh(self._root, self._varying_sizes(page_groups))

    def extract(self, page: Node) -> str:
        """Extract the article from one of the pages used to induce the wrapper.

        If a site mostly serves versions of one article, that article would be mistaken for template text.
        A page with almost no variable text therefore falls back to a single-page wrapper.
        """
        blocks = [
            (node, len(text), self._is_template(node, text))
            for node in page.walk()
            for _, text in node.blocks
        ]
        constant_sizes = [
            size
            for node, size, is_template in blocks
            if is_template and node.tag == "p" and not node.words
        ]
        variable_size = sum(size for _, size, is_template in blocks if not is_template)
        if (
            blocks
            and not variable_size
            or sum(constant_sizes) > 4 * variable_size
            and not self._has_headline(page)
        ):
            return Wrapper([page]).extract(page)
        return "\n".join(text for _, text in sorted(self._article(page)))

    def _merge(self, slot: Slot, node: Node, mapping: dict) -> None:
        self._slot_of[node] = slot
        last_matched, insertions = None, {}
        for child in node.children:
            child_slot, child_mapping = mapping.get(child) or (
                Slot(child.tag, child.words),
                {},
            )
            if child in mapping:
                last_matched = child_slot
            else:
                insertions.setdefault(last_matched, []).append(child_slot)
            self._merge(child_slot, child, child_mapping)
        if insertions:
            merged = [
                child_slot
                for existing in slot.children
                for child_slot in (existing, *insertions.get(existing, ()))
            ]
            slot.children = insertions.get(None, []) + merged

    def _near_copies(self, pages: Sequence[Node]) -> list[list[Node]]:
        """Group near-duplicate pages, ignoring text that is constant in its slot across different titles."""
        sizes = {}
        slot_counts = Counter()
        block_counts = Counter()
        titles = defaultdict(set)
        for page in pages:
            nodes, title = list(iter_text_nodes(page)), extract_title(page) or page
            sizes[page] = {
                (self._slot_of[node], text): len(text) * weight
                for node, weight in nodes
                for _, text in node.blocks
            }
            slot_counts.update(self._slot_of[node] for node, _ in nodes)
            for block in sizes[page]:
                block_counts[block] += 1
                titles[block].add(title)
        template = {
            block
            for block, count in block_counts.items()
            if count == slot_counts[block[0]] and len(titles[block]) > 1
        }
        totals = {
            page: sum(
                size for block, size in sizes[page].items() if block not in template
            )
            for page in pages
        }
        shared = {
            page: {block for block in sizes[page] if block_counts[block] > 1} - template
            for page in pages
        }

        def are_near_duplicates(left: Node, right: Node) -> bool:
            common = shared[left] & shared[right]
            size = sum(sizes[left][block] for block in common) if common else 0
            return (
                size > NEAR_DUPLICATE_THRESHOLD * totals[left]
                and size > NEAR_DUPLICATE_THRESHOLD * totals[right]
            )

        groups = []
        for page in filter(shared.get, pages):
            matching_groups = [
                group
                for group in groups
                if any(are_near_duplicates(page, other) for other in group)
            ]
            groups = [group for group in groups if group not in matching_groups]
            groups.append(
                [page, *(other for group in matching_groups for other in group)]
            )
        return groups + [[page] for page in pages if not shared[page]]

    def _count(self, page_group: Sequence[Node]) -> None:
        texts_by_slot = defaultdict(set)
        for node in (node for page in page_group for node in page.walk()):
            slot = self._slot_of[node]
            texts_by_slot[slot].update(text for _, text in node.blocks)
            slot.lists_records |= _is_repeated_record(node)
            if node.blocks:
                slot.chars += sum(len(text) for _, text in node.blocks)
                slot.link_chars += node.link_chars
        for slot, texts in texts_by_slot.items():
            slot.visits += 1
            slot.pages += bool(texts)
            slot.texts.update(texts)

    def _body(self, page: Node) -> Node | None:
        """Return the node that holds most of the page's non-constant text, if any."""
        sizes = {
            node: weight
            * sum(
                len(text)
                for _, text in node.blocks
                if not self._is_constant(node, text)
            )
            for node, weight in iter_text_nodes(page)
        }
        total = sum(sizes.values())
        return next((node for node, size in sizes.items() if 2 * size > total), None)

    def _varying_sizes(
        self, page_groups: Sequence[Sequence[Node]]
    ) -> dict[Slot, Counter]:
        """Return the sizes of each slot's variable texts, scaled so that a near-duplicate group counts as one page."""
        sizes = defaultdict(Counter)
        for group in page_groups:
            block_counts = Counter()
            for page in group:
                block_counts.update(
                    {
                        (self._slot_of[node], text)
                        for node in page.walk()
                        for _, text in self._own_content(node)
                    }
                )
            for (slot, text), count in block_counts.items():
                sizes[slot][text] = max(
                    sizes[slot][text], len(text) * count / len(group)
                )
        return sizes

    def _weigh(self, slot: Slot, sizes: dict[Slot, Counter]) -> float:
        children_weight = sum(self._weigh(child, sizes) for child in slot.children)
        slot.weight = (sizes[slot].total() + children_weight) * (
            RECORD_WEIGHT if slot.lists_records else 1
        )
        return slot.weight

    def _is_constant(self, node: Node, text: str) -> bool:
        return (
            self._slot_of[node].is_constant(text)
            or (node, text) in self._site_constants
        )

    def _is_template(self, node: Node, text: str) -> bool:
        slot = self._slot_of[node]
        is_rotating = (
            slot.rotates
            and slot.texts[text] > 1
            or (node, text) in self._site_stock
            and slot.may_rotate
        )
        return self._is_constant(node, text) or is_rotating and node not in self._bodies

    def _own_content(self, node: Node) -> list[tuple[int, str]]:
        if not node.blocks or self._slot_of[node].is_menu:
            return []
        return [block for block in node.blocks if not self._is_template(node, block[1])]

    def _content(self, root: Node) -> list[tuple[int, str]]:
        return [block for node in root.walk() for block in self._own_content(node)]

    def _has_headline(self, root: Node) -> bool:
        return any(node.tag == "h1" and self._own_content(node) for node in root.walk())

    def _article(self, node: Node) -> list[tuple[int, str]]:
        """Descend while a single container holds the article, then return the blocks from its headline to its end."""
        weights = {
            child: self._slot_of[child].weight
            for child in node.children
            if self._content(child)
        }
        # A page has no article if it only fills the minor slots that surround the article on most pages.
        slot = self._slot_of[node]
        total = sum(weights.values())
        all_slots_common = all(
            2 * self._slot_of[child].visits > slot.visits for child in weights
        )
        with_headline = [child for child in weights if self._has_headline(child)]
        # Use the maximum unfilled weight: a page missing many low-weight slots just has a shorter article.
        unfilled_slots = set(slot.children) - {
            self._slot_of[child] for child in weights
        }
        missing_weight = max(
            (child_slot.weight for child_slot in unfilled_slots), default=0
        )
        if (
            not weights
            or all_slots_common
            and not with_headline
            and total < MINOR_TEXT_THRESHOLD * (total + missing_weight)
        ):
            return self._own_content(node)
        semantic_nodes = [
            child
            for child in weights
            if child.holds("main") or child in with_headline and child.holds("article")
        ]
        full_articles = [child for child in with_headline if child.holds("p")]
        # Require a minimum weight, since one of many sections may have an article-like name by chance.
        candidates = [
            child
            for child in weights
            if LIKELY_CONTENT_BONUS * weights[child] >= DOMINANT_TEXT_THRESHOLD * total
        ]
        preferred = full_articles or [
            child
            for child in candidates
            if child.is_named_article and not child.repeated
        ]
        body = max(
            semantic_nodes or weights,
            key=lambda child: weights[child]
            * (LIKELY_CONTENT_BONUS if child in preferred else 1),
        )
        is_dominant = (
            body in preferred or weights[body] >= DOMINANT_TEXT_THRESHOLD * total
        )

        has_body_text = bool(self._own_content(node)) or any(
            child.tag == "p" for child in weights
        )
        is_container = not (body.tag in PROSE_TAGS or body.repeated or has_body_text)
        if node.tag != "article" and (
            semantic_nodes
            or is_container
            and (body in full_articles or is_dominant and not with_headline)
        ):
            return self._article(body)

        def is_article_part(child: Node) -> bool:
            if any(self._slot_of[item].lists_records for item in child.children):
                return False
            if node.tag == "article" or not (is_dominant or body.tag in PROSE_TAGS):
                return True
            matches_body = body.repeated and (child.tag, child.words) == (
                body.tag,
                body.words,
            )
            return (
                matches_body
                or child in with_headline[:1]
                or child.tag in PROSE_TAGS
                or child.tag == "table"
            )

        parts = [
            self._own_content(node),
            *map(self._content, {body, *filter(is_article_part, weights)}),
        ]
        positions = [position for part in parts for position, _ in part]
        first, last = min(positions), max(positions)
        return [block for block in self._content(node) if first <= block[0] <= last]


def iter_text_nodes(node: Node, weight: float = 1.0) -> Iterator[tuple[Node, float]]:
    """Yield each node that directly contains text, with its per-character weight relative to body text."""
    weight *= RECORD_WEIGHT if _is_repeated_record(node) else 1
    if node.blocks:
        is_menu = (
            node.tag not in HEADING_TAGS
            and node.link_chars
            >= MENU_THRESHOLD * sum(len(text) for _, text in node.blocks)
        )
        yield node, 0.0 if is_menu else weight
    for child in node.children:
        yield from iter_text_nodes(child, weight)


def extract_title(page: Node) -> str:
    return "\n".join(
        text
        for node in page.walk()
        if node.tag in ("h1", "h2")
        for _, text in node.blocks
    )


def digest(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def hash_node_paths(page: Node) -> dict[Node, int]:
    """Hash each node's path from the root, using each step's name and index among same-named siblings."""
    paths = {page: 0}
    for node in page.walk():
        name_counts = {}
        for child in node.children:
            name = " ".join([child.tag, *sorted(child.words)])
            name_counts[name] = name_counts.get(name, 0) + 1
            paths[child] = digest(f"{name} {name_counts[name]}", paths[node])
    return paths


def _find_template_matches(
    template: Mapping[int, bool] | None, pages: Sequence[Node]
) -> tuple[set, set]:
    """Return the ``(node, text)`` pairs found in the site template, as two sets: constant and rotating."""
    constants, rotating = set(), set()
    for page in pages if template else ():
        for node, path in hash_node_paths(page).items():
            for _, text in node.blocks:
                if (key := digest(text, path)) in template:
                    (constants if template[key] else rotating).add((node, text))
    return constants, rotating


def _is_repeated_record(node: Node) -> bool:
    # Article sections also repeat, but are distinguished by their h2 headings.
    return (
        node.repeated
        and len(node.children) > 1
        and node.tag in ("article", "div", "li")
        and not node.holds("h2")
    )


def _match_trees(slot: Slot, node: Node) -> tuple[int, dict]:
    """Run simple tree matching and return the score and the best mapping that preserves parents and sibling order.

    The mapping assigns each matched child its slot and its subtree's mapping. Exact name matches score double.
    Long sibling lists are paired by name instead, regardless of order.
    """
    is_wide = len(slot.children) * len(node.children) > MAX_ALIGNMENT_PAIRS
    score, mapping = (
        _pair_by_name(slot, node) if is_wide else _align_children(slot, node)
    )
    return score + 1 + (slot.words == node.words), mapping


def _align_children(slot: Slot, node: Node) -> tuple[int, dict]:
    prev_row = [(0, None)] * (len(node.children) + 1)
    for child_slot in slot.children:
        row = [(0, None)]
        for i, child in enumerate(node.children):
            best = row[i] if row[i][0] > prev_row[i + 1][0] else prev_row[i + 1]
            if child_slot.tag == child.tag and (
                child_slot.words == child.words or child_slot.words & child.words
            ):
                score, child_mapping = _match_trees(child_slot, child)
                if prev_row[i][0] + score > best[0]:
                    best = (
                        prev_row[i][0] + score,
                        (child, child_slot, child_mapping, prev_row[i][1]),
                    )
            row.append(best)
        prev_row = row
    (score, backpointer), mapping = prev_row[-1], {}
    while backpointer:
        child, child_slot, child_mapping, backpointer = backpointer
        mapping[child] = (child_slot, child_mapping)
    return score, mapping


def _pair_by_name(slot: Slot, node: Node) -> tuple[int, dict]:
    """Match each child to the first free slot, trying name and child names, then name only, then any shared word."""
    signature_fns = (
        lambda item: [
            (
                item.tag,
                item.words,
                frozenset((subitem.tag, subitem.words) for subitem in item.children),
            )
        ],
        lambda item: [(item.tag, item.words)],
        lambda item: [(item.tag, word) for word in sorted(item.words)],
    )
    total, mapping, used_slots = 0, {}, set()
    for signature_fn in signature_fns:
        free_slots = defaultdict(list)
        for child_slot in reversed(slot.children):
            for signature in signature_fn(child_slot):
                free_slots[signature].append(child_slot)
        for child in node.children:
            for signature in signature_fn(child):
                while child not in mapping and free_slots[signature]:
                    if (child_slot := free_slots[signature].pop()) not in used_slots:
                        score, child_mapping = _match_trees(child_slot, child)
                        total, mapping[child] = total + score, (
                            child_slot,
                            child_mapping,
                        )
                        used_slots.add(child_slot)
    return total, mapping
