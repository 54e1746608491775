"""A minimal HTML parser and element tree for pages whose only unclosed tags are paragraphs and emphasis."""

import re
from html import unescape

TOKEN_PATTERN = re.compile(
    r"<!--.*?-->|<![^>]*>|<(script|style)([^>]*)>(.*?)</\1>|<(/?)([a-z]\w*)([^>]*)>",
    re.S | re.I,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:=(?:"([^"]*)"|'([^']*)'|(\S+)))?""")


class Node:
    def __init__(self, tag, attributes="", parent=None, code=None):
        self.tag = tag.lower()
        self.parent = parent
        self.code = code
        self.children = []
        self.attributes = {
            name.lower(): unescape("".join(value))
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        if parent:
            parent.children.append(self)

    def get(self, name, default=None):
        return self.attributes.get(name, default)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def is_a(self, tag, *classes):
        return self.tag == tag and set(classes) <= set(self.get("class", "").split())

    def all(self, tag, *classes):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node) and node.is_a(tag, *classes)
        ]

    def one(self, tag, *classes):
        return next(iter(self.all(tag, *classes)), None)

    @property
    def text(self):
        return "".join(node for node in self.walk() if isinstance(node, str))

    @property
    def packed(self):
        return "".join(node.strip() for node in self.walk() if isinstance(node, str))

    @property
    def spaced(self):
        inner_text = "".join(
            child if isinstance(child, str) else child.spaced for child in self.children
        )
        return (
            inner_text
            if self.tag in ("a", "b", "em", "i", "span", "strong")
            else f" {inner_text * (self.tag != 'aside')} "
        )

    @property
    def collapsed(self):
        return " ".join(self.text.split())


def parse_html(html):
    root = current = Node("")
    position = 0
    for token in TOKEN_PATTERN.finditer(html + "<!>"):
        current.children.append(unescape(html[position : token.start()]))
        position = token.end()
        raw_tag, raw_attributes, code, closing_slash, tag, attributes = token.groups()
        if raw_tag:
            Node(raw_tag, raw_attributes, current, code)
        elif closing_slash:
            open_node = current
            while open_node and open_node.tag != tag.lower():
                open_node = open_node.parent
            current = open_node.parent if open_node else current
        elif tag:
            node = Node(tag, attributes, current)
            current = (
                current
                if node.tag in ("br", "hr", "img", "input", "link", "meta")
                else node
            )
    return root


def latest(fetches, site):
    """Return the latest fetch with non-null HTML for each URL of ``site``, with the parsed ``page`` added."""
    valid_fetches = [
        fetch
        for fetch in fetches
        if fetch["site"] == site and fetch["html"] is not None
    ]
    latest_by_url = {
        fetch["url"]: fetch
        for fetch in sorted(
            valid_fetches, key=lambda f: (f["fetched_at"], f["fetch_id"])
        )
    }
    return {
        url: {**fetch, "page": parse_html(fetch["html"])}
        for url, fetch in latest_by_url.items()
    }


def build_table_grid(table):
    """Return ``{(row, column): cell}`` with 1-based indices, expanding row and column spans."""
    rows, grid = table.all("tr"), {}
    for start_row, row in enumerate(rows, 1):
        for cell in (
            node
            for node in row.children
            if isinstance(node, Node) and node.tag in ("td", "th")
        ):
            start_col = next(
                column for column in range(1, 10_000) if (start_row, column) not in grid
            )
            for y in range(
                start_row, min(start_row + int(cell.get("rowspan", 1)), len(rows) + 1)
            ):
                for x in range(start_col, start_col + int(cell.get("colspan", 1))):
                    grid.setdefault((y, x), cell)
    return grid
