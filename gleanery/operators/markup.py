"""HTML parsing and CSS selector matching for a single page.

Spark's XML functions reject real-world pages (unclosed tags, markup inside scripts), so this step runs in Python. It
dominates the cost of every extraction job. Pages are therefore only tokenized into tags, and attributes and entities
are decoded lazily for the few elements that a job queries.
"""

import re
from collections.abc import Callable, Iterator
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

BLOCK_TAGS = frozenset(
    """article aside blockquote body caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header html
    li main nav ol p pre section table tbody td tfoot th thead tr ul""".split()
)

# Maps each tag with an optional end tag to the open elements that its start tag implicitly closes.
IMPLIED_END_TAGS = {
    tag: set(tags.split())
    for tags in ("a", "p", "li", "tr", "dd dt", "td th")
    for tag in tags.split()
}

# The search for an open element to close stops at a scope boundary: a table or cell, unless overridden here.
_TABLE_SCOPE_TAGS = frozenset({"table", "td", "th"})
_SCOPE_BOUNDARIES = {
    "p": BLOCK_TAGS,
    "li": _TABLE_SCOPE_TAGS | {"ol", "ul", "article", "main"},
    **dict.fromkeys(("dd", "dt"), _TABLE_SCOPE_TAGS | {"dl", "article", "main"}),
    **dict.fromkeys(("tbody", "td", "tfoot", "th", "thead", "tr"), {"table"}),
    "table": (),
}

ROOT = 0

_TAG_PATTERN = re.compile(
    r"""<(?:
        (?P<name> (?P<raw>(?i:script|style))(?![^\s/>]) | /?[A-Za-z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+ ) >?
        (?(raw) (?P<code> (?: [^<]++ | <(?!/(?i:(?P=raw))[\s/>]) )*+ ) )
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING_PATTERN = re.compile(r"""(^|[\s"'])/\Z""")
_BARE_AMPERSAND_PATTERN = re.compile(r"&(?![A-Za-z0-9]+;|#)")
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")

_SELECTOR_STEP_PATTERN = re.compile(r"\s*(>?)\s*([\w-]*)((?:[.#][\w-]+|\[[^\]]+\])*)")
_SELECTOR_CONDITION_PATTERN = re.compile(
    r"([.#])([\w-]+)|\[([\w-]+)(?:([~^$]?=)['\"]?(.*?)['\"]?)?\]"
)
_SELECTOR_SHORTHANDS = {".": ("class", "~="), "#": ("id", "=")}
_ATTRIBUTE_OPERATORS = {
    "": lambda actual, _: True,
    "=": str.__eq__,
    "^=": str.startswith,
    "$=": str.endswith,
    "~=": lambda actual, expected: expected in actual.split(),
}


class Page:
    """A parsed HTML page, stored as parallel lists with one entry per tag. An element is the index of its start tag.

    An element contains everything between its index and ``ends[element]``. ``ROOT`` represents the whole page.
    """

    def __init__(self, html: str):
        tokens = _TAG_PATTERN.split("<!>" + html)
        self.tags = [name.lower() if name else "" for name in tokens[1::5]]
        self._attributes = tokens[3::5]
        self.scripts = tokens[4::5]
        self._texts = tokens[5::5]
        self.parents, self.ends = _build_element_tree(self.tags, self._attributes)

    def text_nodes(self, element: int) -> list[str]:
        """Return the decoded text nodes inside an element, excluding scripts, styles and comments."""
        return [
            _decode_entities(node) if "&" in node else node
            for node in self._texts[element : self.ends[element]]
            if node
        ]

    def text_after(self, tag_index: int) -> str:
        """Return the decoded text between a tag and the next one."""
        return _decode_entities(self._texts[tag_index])

    def attribute(self, element: int, name: str) -> str | None:
        """Return an attribute's decoded value. Named entities require a semicolon, so ``?a=1&copy=2`` is preserved."""
        raw_attributes = self._attributes[element]
        for attribute_name, *value_groups in (
            _ATTRIBUTE_PATTERN.findall(raw_attributes) if raw_attributes else ()
        ):
            if attribute_name.lower() == name:
                value = "".join(value_groups)
                return (
                    _decode_entities(_BARE_AMPERSAND_PATTERN.sub("&amp;", value))
                    if "&" in value
                    else value
                )
        return None


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric entities are replaced first, as they can make ``unescape`` raise."""
    return unescape(_OVERLONG_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))


def _build_element_tree(
    tags: list[str], attributes: list[str]
) -> tuple[list[int], list[int]]:
    """Return the parent index and end index of each element.

    Closing an element also closes its open descendants, except that only a block element can close another block.
    """
    parents = [ROOT] * len(tags)
    ends = [len(tags)] * len(tags)
    # Each element's innermost enclosing block, and the tag names of elements that have not been closed directly.
    enclosing_blocks = [ROOT] * len(tags)
    unclosed_tags = tags.copy()
    # Per tag, the last range of open elements searched without a match. Skipping it keeps deeply nested pages linear.
    unmatched_ranges: dict[str, range] = {}

    def close_element(innermost: int, tag_index: int, tag_names: set[str]) -> int:
        target = innermost
        skip_range = unmatched_ranges.get(tags[tag_index], ())
        boundary_tags = _SCOPE_BOUNDARIES.get(
            tags[tag_index].lstrip("/"), _TABLE_SCOPE_TAGS
        )
        while (
            unclosed_tags[target] not in tag_names
            and target != ROOT
            and tags[target] not in boundary_tags
        ):
            target = skip_range.start - 1 if target in skip_range else parents[target]
        if unclosed_tags[target] in tag_names:
            ends[target], unclosed_tags[target] = tag_index, ""
            if tags[target] in BLOCK_TAGS or enclosing_blocks[innermost] < target:
                while innermost >= target:
                    ends[innermost], innermost = (
                        min(tag_index, ends[innermost]),
                        parents[innermost],
                    )
        if target < innermost:
            unmatched_ranges[tags[tag_index]] = range(target + 1, innermost + 1)
        return innermost

    current = ROOT
    for index, tag in enumerate(tags):
        if not tag:
            continue
        if tag[0] != "/":
            if tag in IMPLIED_END_TAGS:
                current = close_element(current, index, IMPLIED_END_TAGS[tag])
            parents[index] = current
            if tag in VOID_TAGS or (
                attributes[index][-1:] == "/"
                and _SELF_CLOSING_PATTERN.search(attributes[index])
            ):
                ends[index] = index
            else:
                enclosing_blocks[index], current = (
                    index if tag in BLOCK_TAGS else enclosing_blocks[current]
                ), index
        elif tag[1:] == unclosed_tags[current]:
            ends[current], current = index, parents[current]
        else:
            current = close_element(current, index, {tag[1:]})
    return parents, ends


def compile_selector(selector: str) -> Callable[[Page, int], Iterator[int]]:
    """Compile a CSS selector into a function that yields the matching elements within a scope, in document order.

    Supported: ``tag``, ``.class``, ``#id``, ``[name]``, ``[name=v]``, ``[name^=v]``, ``[name$=v]``, ``[name~=v]``,
    and the descendant and child combinators.
    """
    steps = [
        (combinator, tag.lower(), _parse_conditions(condition_text))
        for combinator, tag, condition_text in _SELECTOR_STEP_PATTERN.findall(selector)
        if tag or condition_text
    ]
    if _SELECTOR_STEP_PATTERN.sub("", selector) or not steps:
        raise ValueError(f"unsupported selector: {selector!r}")
    _, last_tag, last_conditions = steps[-1]
    is_tag_only = len(steps) == 1 and not last_conditions

    def matches(page: Page, element: int, step_index: int) -> bool:
        is_child, tag, conditions = steps[step_index]
        if tag and page.tags[element] != tag:
            return False
        for name, compare, expected in conditions:
            value = page.attribute(element, name)
            if value is None or not compare(value, expected):
                return False
        ancestor = page.parents[element]
        while step_index and not matches(page, ancestor, step_index - 1):
            if is_child or ancestor == ROOT:
                return False
            ancestor = page.parents[ancestor]
        return True

    def find_matches(page: Page, scope: int) -> Iterator[int]:
        for element, tag in enumerate(
            page.tags[scope + 1 : page.ends[scope]], scope + 1
        ):
            if (tag == last_tag or not last_tag) and (
                is_tag_only or matches(page, element, len(steps) - 1)
            ):
                yield element

    return find_matches


def _parse_conditions(text: str) -> list[tuple]:
    if _SELECTOR_CONDITION_PATTERN.sub("", text):
        raise ValueError(f"unsupported selector condition: {text!r}")
    conditions = []
    for (
        shorthand,
        shorthand_value,
        name,
        operator,
        value,
    ) in _SELECTOR_CONDITION_PATTERN.findall(text):
        name, operator = _SELECTOR_SHORTHANDS.get(shorthand, (name.lower(), operator))
        conditions.append(
            (name, _ATTRIBUTE_OPERATORS[operator], shorthand_value or value)
        )
    return conditions
