"""Union-free wrappers of web pages: one expression that all pages of a site match.

A page is a tree of block elements with text blocks as leaves. A wrapper is such a tree whose
children may be repeated (one or more) or optional, but never alternatives. It is inferred by aligning
pages one after another: elements that match are merged, runs of alike siblings become one repeated group,
elements that only one side has become optional, and every text leaf becomes a slot. Siblings that recur in
the same order, such as headings and paragraphs, become a repeated group of optional members, so a wrapper stays
small however long a page is.

Trees are nested lists ``[label, repeated, optional, children]``; a text leaf has the label ``#`` and a group ``()``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

TEXT = "#"
GROUP = "()"
#: Elements within a line of text; all others end the text block before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open element of their own kind.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
#: Elements left out with all they hold. One without an end tag holds nothing, so the text behind it stays.
HIDDEN = frozenset("button noscript object select svg template".split())
#: Left out too. These hold no other elements, and run to the end of the page if nothing ends them.
RAW = frozenset("iframe script style textarea title".split())
#: The text of deeper elements belongs to their ancestor at this depth.
DEEPEST = 200

_ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(sorted(RAW))})(?=[\s/>])(?!{_ATTRIBUTES}(?<=/)>).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[^a-z]+")


def _hidden_parts(tokens: list[re.Match]) -> dict[int, int]:
    """Start and end of each hidden element that has an end tag."""
    parts, opened = {}, {name: [] for name in HIDDEN}
    for token in tokens:
        name = token[3] and token[3].lower()
        if name in HIDDEN:
            if not token[2]:
                if not token[4].endswith("/"):
                    opened[name].append(token.start())
            elif opened[name]:
                parts[opened[name].pop()] = token.end()
    return parts


def parse(html: str) -> tuple[list, list[tuple[str, int]]]:
    """Tree of a page, and its text blocks in order, each with the number of its characters inside links.

    Character references are decoded and white space is made single blanks. Scripts, styles, form controls and comments are skipped.
    """
    root: list = ["html", False, False, []]
    # Names of the open elements, and the tree node that takes the text of each.
    stack, opened, blocks, pieces = [("html", root)], Counter(), [], []
    at, in_link, linked = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text:
                stack[-1][1][3].append([TEXT, False, False, []])
                blocks.append((text, min(linked, len(text))))
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw)
            pieces.append(text)
            linked += in_link * len(text)

    tokens = list(_TOKEN.finditer(html))
    hidden = _hidden_parts(tokens)
    for token in tokens:
        if token.start() < at:
            continue
        add(html[at : token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag, closing = tag.lower(), bool(token[2])
        if tag in HIDDEN:
            at = hidden.get(token.start(), at)
            continue
        if tag in RAW:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        in_link = False
        if tag in VOID:
            continue
        if opened[tag] and (closing or tag in SELF_CLOSING):
            # An element left open inside is closed with it; a stray end tag closes nothing.
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth][0]
                if open_tag == tag:
                    opened.subtract(name for name, _ in stack[depth:])
                    del stack[depth:]
                    break
                if not closing and open_tag not in SELF_CLOSING:
                    break
        if not closing and tag != "html":
            node = stack[-1][1]
            if len(stack) < DEEPEST:
                node = [_label(tag, token[4]), False, False, []]
                stack[-1][1][3].append(node)
            stack.append((tag, node))
            opened[tag] += 1
    add(html[at:])
    end_block()
    return root, blocks


def _label(tag: str, attributes: str) -> str:
    names = [part for found in _NAMES.findall(attributes) for part in _NAME_PARTS.split("".join(found).lower()) if part] if "=" in attributes else []
    return ".".join([tag, *sorted(set(names))])


def alike(a: list, b: list) -> bool:
    """Whether two siblings may be instances of one group: same label, and some common child if both have any."""
    return a[0] == b[0] and (not a[3] or not b[3] or not {c[0] for c in a[3]}.isdisjoint(c[0] for c in b[3]))


def fold(node: list) -> list:
    """The wrapper of a single page: runs of alike siblings become repeated groups."""
    return [node[0], node[1], node[2], _fold_run([fold(child) for child in node[3]])]


def _members(children: list) -> list:
    """``children`` with the members of groups in place of the groups."""
    return [member for child in children for member in (child[3] if child[0] == GROUP else [child])]


def _group(children: list) -> list:
    """One repeated group that matches ``children`` in any number; alike ones become one member."""
    members, known = [], defaultdict(list)
    for child in _members(children):
        same = next((member for member in known[child[0]] if alike(member, child)), None)
        if same is None:
            same = [child[0], child[1], True, child[3]]
            members.append(same)
            known[child[0]].append(same)
        else:
            same[:] = merge(same, child)
    return [GROUP, True, False, members]


def _belongs(child: list, group: list) -> bool:
    return group[0] == GROUP != child[0] and any(alike(member, child) for member in group[3])


def _fold_run(children: list) -> list:
    run: list = []
    for child in children:
        while run and _belongs(run[-1], child):
            child = _group([run.pop(), child])
        if run and _belongs(child, run[-1]):
            run[-1] = _group([run[-1], child])
        elif run and alike(run[-1], child):
            run[-1] = merge(run[-1], child)
            run[-1][1] = True
        else:
            run.append(child)
    grouped = _group_recurring(run)
    return run if len(grouped) == len(run) else _fold_run(grouped)


def _group_recurring(run: list) -> list:
    """``run`` with each stretch between the first and last occurrence of a recurring pair of neighbours as one group."""
    pairs = [(a[0], b[0]) for a, b in zip(run, run[1:], strict=False)]
    last = {pair: i for i, pair in enumerate(pairs)}
    result, at = [], 0
    while at < len(run):
        end, i = at, at
        while i <= end and i < len(pairs):
            if last[pairs[i]] >= i + 2:
                end = max(end, last[pairs[i]] + 1)
            i += 1
        result.append(_group(run[at : end + 1]) if end > at else run[at])
        at = end + 1
    return result


def merge(a: list, b: list) -> list:
    """The wrapper that matches whatever ``a`` or ``b`` matches; their labels are equal."""
    if a == b:
        return [a[0], a[1], a[2], a[3]]
    if a[0] == GROUP:
        return [GROUP, True, a[2] or b[2], _group([a, b])[3]]
    children = []
    matcher = SequenceMatcher(None, [c[0] for c in a[3]], [c[0] for c in b[3]], autojunk=False)
    for kind, a_from, a_to, b_from, b_to in matcher.get_opcodes():
        if kind == "equal":
            children += [merge(x, y) for x, y in zip(a[3][a_from:a_to], b[3][b_from:b_to], strict=True)]
        else:
            children += [[c[0], c[1], True, c[3]] for c in [*a[3][a_from:a_to], *b[3][b_from:b_to]]]
    return [a[0], a[1] or b[1], a[2] or b[2], _fold_run(children)]


def slots(wrapper: list) -> Iterator[tuple[str, ...]]:
    """Labels of the elements around each text slot, in order; the place in this order is the slot's number."""
    stack = [(wrapper, ())]
    while stack:
        node, path = stack.pop()
        if node[0] == TEXT:
            yield path
        inner = path if node[0] == GROUP else (*path, node[0])
        stack += [(child, inner) for child in reversed(node[3])]


def locate(wrapper: list, tree: list) -> list[int]:
    """Slot number in ``wrapper`` of each text leaf of ``tree``, in order; -1 for leaves it has no place for."""
    sizes: dict[int, int] = {}
    places: dict[int, dict[str, list]] = {}

    def size(node: list) -> int:
        if id(node) not in sizes:
            sizes[id(node)] = 1 if node[0] == TEXT else sum(map(size, node[3]))
        return sizes[id(node)]

    def places_in(node: list) -> dict[str, list]:
        """Per label, the children of ``node``: place in order, whether they may repeat, slots before them, and themselves."""
        if id(node) not in places:
            found, before = defaultdict(list), 0
            for at, child in enumerate(node[3]):
                for member in _members([child]):
                    found[member[0]].append((at, child[1], before, member))
                    before += size(member)
            places[id(node)] = found
        return places[id(node)]

    def find(node: list, part: list, first: int) -> list[int]:
        if part[0] == TEXT:
            return [first]
        known, found, now, used = places_in(node), [], 0, False
        for child in _members(part[3]):
            named = known.get(child[0], ())
            later = (p for p in named if (p[0] > now or p[0] == now and (p[1] or not used)) and alike(p[3], child))
            place = next(later, None) or next(iter(named), None)
            if place:
                now, used = place[0], True
                found += find(place[3], child, first + place[2])
            else:
                found += [-1] * size(child)
        return found

    return find(wrapper, tree, 0)
