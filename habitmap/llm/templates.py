"""Template-based boilerplate removal and main content extraction.

A layout's template consists of equivalence classes: tokens that occur equally often on each of a
host's pages. A class is valid on a page if its tokens appear in order and nest properly with the
other classes. Text in valid classes is static template text (`wording`). All other text fills the
template's slots. The main text comes from the region with the most prose across the host.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from habitmap.llm.markup import REGION_TAGS, Block, Page

# Weight in a region's score of text inside repeated regions, such as reader comments or teasers.
_RECORD_WEIGHT = 0.2
# Static text gets a small weight to handle hosts whose pages all show the same article.
_WORDING_WEIGHT = 0.1
# Pages that share this fraction of their main text are treated as duplicates of one article.
_DUPLICATE_FRACTION = 0.8


@dataclass(slots=True)
class Slot:
    """Tag, position and per-page text statistics for the elements that share a role."""

    tag: str
    parent: int | None
    repeats: bool = False
    prose: float = 0
    links: float = 0
    wording: float = 0


def extract_slots(page: Page) -> dict[int, Slot]:
    """Group a page's elements by role, outermost first, ignoring text marked as boilerplate."""
    slots = {}
    for element in page.elements:
        if element.role in slots:
            slots[element.role].repeats = True
        else:
            slots[element.role] = Slot(
                element.tag, element.parent and element.parent.role
            )
    for block in page.blocks:
        if not block.element.is_furniture:
            slots[block.element.role].prose += len(block.text) - block.link_chars
            slots[block.element.role].links += block.link_chars
    return slots


class Template:
    """A layout's equivalence classes, most widely used first, each with its tokens in page order.

    For tag tokens, `prose` counts only text that varies between pages and excludes static text.
    """

    def __init__(self, classes: Iterable[list[Mapping[str, Any]]]):
        self.classes = list(classes)
        self.places = {}
        self.sizes = []
        self.slots = {}
        static_chars = Counter()
        for class_id, tokens in enumerate(self.classes):
            self.sizes.append(len(tokens))
            for index, token in enumerate(tokens):
                self.places[token["role"]] = class_id, index
                if token["tag"]:
                    fields = (
                        token[name]
                        for name in ("tag", "parent", "repeats", "prose", "links")
                    )
                    self.slots[token["role"]] = Slot(*fields)
                else:
                    static_chars[token["parent"]] += token["prose"]
        # A class whose own region holds variable text is a content wrapper (frame), never content.
        regions = {
            self._region(role) for role, slot in self.slots.items() if slot.prose
        }
        self.frames = {self.places[role][0] for role in regions if role in self.places}
        # Layout-specific classes are interleaved with the markup shared with other layouts.
        self.woven = set(filter(self._spans_regions, range(len(self.classes))))
        for role, slot in self.slots.items():
            slot.wording = static_chars[role]
            slot.prose += slot.wording

    def main_text(self, page: Page) -> str:
        """Extract the headline and main region text, excluding static text and boilerplate."""
        template_tokens = self.valid_tokens(page)
        blocks = [block for block in page.blocks if not block.element.is_furniture]
        slots = {
            role: self.slots.get(role, slot)
            for role, slot in extract_slots(page).items()
        }
        for role in self._worded_slots(blocks, template_tokens):
            slots[role] = replace(slots[role], prose=slots[role].wording)
        main_roles = _select_main_slots(slots)
        main_blocks = [block for block in blocks if block.element.role in main_roles]
        if (
            article_class := self._copied_article(main_blocks, template_tokens)
        ) is not None:
            return Template(
                self.classes[:article_class] + self.classes[article_class + 1 :]
            ).main_text(page)
        # If nearly all the text is static, the pages are duplicates and that text is the content.
        if (
            sum(
                slots[role].wording - _DUPLICATE_FRACTION * slots[role].prose
                for role in main_roles
            )
            < 0
        ):
            main_blocks = [
                block for block in main_blocks if block.role not in template_tokens
            ]
            blocks = [block for block in blocks if block.role not in template_tokens]
        return "\n\n".join(
            block.text for block in _find_headline(blocks, main_blocks) + main_blocks
        )

    def valid_tokens(self, page: Page) -> set[int]:
        """Return the tokens whose classes are correctly ordered and nested on the page."""
        tokens = [token for token in page.tokens if token in self.places]
        while (invalid_class := self._first_invalid(tokens)) is not None:
            tokens = [
                token for token in tokens if self.places[token][0] != invalid_class
            ]
        return set(tokens)

    def _region(self, role: int) -> int | None:
        """Return the slot's nearest enclosing region, which may be the slot itself."""
        while role in self.slots and self.slots[role].tag not in REGION_TAGS:
            role = self.slots[role].parent
        return role

    def _spans_regions(self, class_id: int) -> bool:
        """Return whether a class occurs once on each of its pages and spans multiple regions."""
        tokens = self.classes[class_id]
        slots = {token["role" if token["tag"] else "parent"] for token in tokens} - {
            None
        }
        return len(set(map(self._region, slots))) > 1 and not tokens[0]["repeats"]

    def _worded_slots(self, blocks: list[Block], template_tokens: set[int]) -> set[int]:
        """Return slots with only static wrapper text on this page, regardless of other layouts."""
        wrapper_tokens = {
            role for role in template_tokens if self.places[role][0] in self.frames
        }
        content_roles = {
            block.element.role for block in blocks if block.role not in wrapper_tokens
        }
        return {block.element.role for block in blocks} - content_roles

    def _copied_article(
        self, main_blocks: list[Block], template_tokens: set[int]
    ) -> int | None:
        """Find a class that is a duplicated article rather than part of the template.

        Such a class fills a more common class's main slots with the headline or nearly all text.
        """
        lengths = Counter()
        candidates = set()
        headline_classes = set()
        for block in main_blocks:
            class_id = (
                self.places[block.role][0] if block.role in template_tokens else None
            )
            lengths[class_id] += len(block.text)
            if class_id is None or class_id in self.frames:
                continue
            slot = self.slots[block.element.role]
            if self.places[block.element.role][0] != class_id:
                candidates.add(class_id)
                if slot.tag == "h1":
                    headline_classes.add(class_id)
        for class_id in sorted(candidates, reverse=True):
            fraction = lengths[class_id] / (lengths[class_id] + lengths[None])
            if class_id in headline_classes or fraction >= _DUPLICATE_FRACTION:
                return class_id
        return None

    def _first_invalid(self, tokens: list[int]) -> int | None:
        """Return the first class that is out of order or improperly nested, if any.

        When two classes overlap, the rarer one is invalid unless it may interleave (`woven`).
        """
        expected, open_classes = [0] * len(self.sizes), []
        for class_id, index in map(self.places.get, tokens):
            if index != expected[class_id]:
                return class_id
            if index == 0:
                open_classes.append(class_id)
            elif open_classes[-1] != class_id:
                for inner_id in reversed(
                    open_classes[open_classes.index(class_id) + 1 :]
                ):
                    if max(class_id, inner_id) not in self.woven:
                        return max(class_id, inner_id)
            expected[class_id] = (index + 1) % self.sizes[class_id]
            if expected[class_id] == 0:
                open_classes.remove(class_id)
        return max(open_classes, default=None)


def _select_main_slots(slots: dict[int, Slot]) -> set[int]:
    """Return the main region's roles, excluding link lists and subregions with static labels."""
    # Attribute each slot's text to the nearest region that occurs once per page.
    region = {}
    weight = {}
    scores = defaultdict(float)
    labelled_regions = set()
    for role, slot in slots.items():
        is_region = slot.tag in REGION_TAGS or slot.parent is None
        if is_region and not slot.repeats:
            region[role], weight[role] = role, 1
        else:
            in_record = (
                region[slot.parent] != slot.parent
                and slots[slot.parent].tag in REGION_TAGS
            )
            region[role] = region[slot.parent]
            weight[role] = _RECORD_WEIGHT if in_record else weight[slot.parent]
        scores[region[role]] += weight[role] * (
            slot.prose - (1 - _WORDING_WEIGHT) * slot.wording
        )
        if slot.wording:
            labelled_regions.add(region[role])

    path = [max(scores, key=scores.get)]
    while slots[path[-1]].parent is not None:
        path.append(slots[path[-1]].parent)
    content_root = next(
        (role for role in path if slots[role].tag == "article"), path[0]
    )

    main_roles = {content_root}
    excluded_regions = labelled_regions.difference(path)
    for role, slot in slots.items():
        if slot.parent in main_roles and role not in excluded_regions:
            main_roles.add(role)
    prose_tags = {"p", "h1"}
    return {
        r
        for r in main_roles
        if slots[r].links <= slots[r].prose or slots[r].tag in prose_tags
    }


def _find_headline(blocks: list[Block], main_blocks: list[Block]) -> list[Block]:
    """Return the last `h1` block before `main_blocks`, unless they already contain one."""
    if not main_blocks or any(block.element.tag == "h1" for block in main_blocks):
        return []
    return [
        block
        for block in blocks[: blocks.index(main_blocks[0])]
        if block.element.tag == "h1"
    ][-1:]
