"""Field extraction from captured HTML pages.

Pages are parsed once each, on the executors, inside ``mapInArrow`` with the
standard library's ``html.parser``; the parse emits raw strings per card or
per page into a ``map<string,string>`` and all cleaning (trimming, id
patterns, job-type rules) happens afterwards in native Spark expressions.

What to extract is data: a *profile* names the card selector, the link
selector and, per field, a selector with an extraction mode.  Selectors are
descendant chains of compound steps (``tag``, ``.class``, ``#id``), which is
all the site profiles need.

Extraction modes:

``first_text``      first direct text node of the first matching element
``direct_joined``   direct text nodes of all matching elements, space-joined,
                    trimmed ('' when nothing matches)
``all_joined``      descendant text of all matching elements, each piece trimmed,
                    blanks dropped, space-joined ('' when nothing matches)
``attr:<name>``     attribute of the first matching element
``criterion:<label>``  text of the ``text`` step of the first ``item`` element whose
                    ``header`` step's first text contains the label (the
                    selector is ``"item|header|text"``)
``after_label:<label>``  first text of a following sibling of the first element
                    whose first text contains the label
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
# An open element of the key's tag is closed by a new start tag in the set.
IMPLIED_END = {
    "p": {"p", "div", "ul", "ol", "table", "section", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "form"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list[Node | str] = []
        self.parent = parent

    def elements(self) -> Iterator[Node]:
        """Descendant elements in document order (self excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def direct_texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def all_texts(self) -> list[str]:
        out: list[str] = []
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.children))
        return out


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        closers = self.current
        while closers is not self.root and tag in IMPLIED_END.get(closers.tag, ()):
            closers = closers.parent
            self.current = closers
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        children = self.current.children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(text: str) -> Node:
    builder = _TreeBuilder()
    try:
        builder.feed(text or "")
        builder.close()
    except Exception:
        pass
    return builder.root


_STEP = re.compile(r"([a-zA-Z][a-zA-Z0-9-]*)?((?:[.#][A-Za-z0-9_-]+)*)")


def _compile_step(step: str) -> tuple[str | None, list[str], str | None]:
    m = _STEP.fullmatch(step)
    if not m:
        raise ValueError(f"unsupported selector step: {step!r}")
    tag = m.group(1).lower() if m.group(1) else None
    classes, ident = [], None
    for kind, name in re.findall(r"([.#])([A-Za-z0-9_-]+)", m.group(2) or ""):
        if kind == ".":
            classes.append(name)
        else:
            ident = name
    return tag, classes, ident


def compile_selector(selector: str) -> list[tuple[str | None, list[str], str | None]]:
    return [_compile_step(s) for s in selector.split()]


def _matches(node: Node, step) -> bool:
    tag, classes, ident = step
    if tag and node.tag != tag:
        return False
    if ident and node.attrs.get("id") != ident:
        return False
    return all(c in node.classes for c in classes)


def select(scope: Node, steps) -> list[Node]:
    """Elements matching a descendant chain within ``scope`` (the scope
    element included, nothing above it), in document order."""
    out = []
    candidates = ([scope] if scope.parent is not None else []) + list(scope.elements())
    for node in candidates:
        if not _matches(node, steps[-1]):
            continue
        i = len(steps) - 2
        anc = node
        while i >= 0 and anc is not scope:
            anc = anc.parent
            if _matches(anc, steps[i]):
                i -= 1
        if i < 0:
            out.append(node)
    return out


def _first_text(nodes: list[Node]) -> str | None:
    if not nodes:
        return None
    texts = nodes[0].direct_texts()
    return texts[0] if texts else None


def _extract(scope: Node, selector: str, mode: str) -> str | None:
    if mode.startswith("criterion:"):
        label = mode.split(":", 1)[1]
        item_sel, header_sel, text_sel = (compile_selector(s) for s in selector.split("|"))
        for item in select(scope, item_sel):
            header = _first_text(select(item, header_sel)) or ""
            if label in header.strip():
                return _first_text(select(item, text_sel)) or ""
        return None
    nodes = select(scope, compile_selector(selector))
    if mode == "first_text":
        return _first_text(nodes)
    if mode == "direct_joined":
        return " ".join(t for n in nodes for t in n.direct_texts()).strip()
    if mode == "all_joined":
        pieces = [t.strip() for n in nodes for t in n.all_texts()]
        return " ".join(p for p in pieces if p)
    if mode.startswith("attr:"):
        return nodes[0].attrs.get(mode.split(":", 1)[1]) if nodes else None
    if mode.startswith("after_label:"):
        label = mode.split(":", 1)[1]
        for node in nodes:
            texts = node.direct_texts()
            if not texts or label not in texts[0]:
                continue
            siblings = node.parent.children if node.parent else []
            after = siblings[siblings.index(node) + 1:]
            for sib in after:
                if isinstance(sib, Node) and sib.tag == node.tag:
                    t = sib.direct_texts()
                    if t:
                        return t[0]
        return None
    raise ValueError(f"unknown extraction mode: {mode}")


def extract_page(html: str, page_url: str | None, profile: dict) -> list[tuple[int, dict[str, str | None]]]:
    """Rows of ``(position, fields)`` for one page under a profile.

    With a ``card`` selector every card is a row (position counts all cards);
    ``link`` adds ``href`` and the absolute ``link`` against ``base`` or the
    page URL.  Without one the page itself is one row at position 0.
    """
    root = parse_html(html)
    fields = profile.get("fields", {})
    if "card" not in profile:
        return [(0, {name: _extract(root, sel, mode) for name, (sel, mode) in fields.items()})]
    rows = []
    base = profile.get("base") or page_url or ""
    for pos, card in enumerate(select(root, compile_selector(profile["card"]))):
        values = {name: _extract(card, sel, mode) for name, (sel, mode) in fields.items()}
        if "link" in profile:
            href = _extract(card, profile["link"], "attr:href")
            values["href"] = href
            values["link"] = urljoin(base, href) if href else None
        rows.append((pos, values))
    return rows


def arrow_extractor(profile: dict, html_col: str, url_col: str | None, passthrough: list[str],
                    profile_col: str | None = None):
    """A ``mapInArrow`` function: one parse per page, one row per card.

    With ``profile_col`` set, ``profile`` maps that column's value to the
    profile for the row, so pages of several sites and roles share one pass.
    """

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            cols = batch.to_pydict()
            out = {c: [] for c in passthrough}
            out["position"], out["fields"] = [], []
            n = batch.num_rows
            for i in range(n):
                url = cols[url_col][i] if url_col else None
                chosen = profile[cols[profile_col][i]] if profile_col else profile
                for pos, values in extract_page(cols[html_col][i], url, chosen):
                    for c in passthrough:
                        out[c].append(cols[c][i])
                    out["position"].append(pos)
                    out["fields"].append(list(values.items()))
            arrays = [pa.array(out[c], type=batch.schema.field(c).type) for c in passthrough]
            arrays.append(pa.array(out["position"], type=pa.int32()))
            arrays.append(pa.array(out["fields"], type=pa.map_(pa.string(), pa.string())))
            yield pa.RecordBatch.from_arrays(arrays, names=[*passthrough, "position", "fields"])

    return run
