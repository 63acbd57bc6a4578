"""Extract the main text of web pages with wrappers learned from each host.

Pages of a host come from templates. A wrapper is a union-free regular expression over such a
template: elements, text slots, groups that repeat and parts that are optional. It starts as the
first page and is aligned with one page after another: equal neighbours fold into a repeated group,
an element that one side lacks becomes optional, and text that differs becomes a slot.

Every page takes part. Tasks align their own pages into one wrapper for each host, and these few
partial wrappers are aligned with each other, so a host with a third of all pages is no hot group.

The wrapper shows where a host keeps its article: in its ``article`` or ``main`` element, else in the
element that encloses all text that differs between pages. Extraction walks a page, leaves out what
stands in menus, forms, adverts and the like, and keeps the rest of the article's element.

Names like ``has-sidebar`` or ``elementor-widget`` also stand on elements that hold the article. Pages vote
on each such name, and where it mostly holds the article, it marks no aside on that host.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Generator, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import saved
from ledgerflow.sources.lake import table_scan

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Part of a hyphenated name with a digit, and its letters if the digits come last.
_NUMBERED = re.compile(r"([-_]*)(?:([a-z]+)\d+(?=[-_]|$)|[^-_]*\d[^-_]*)")

# Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that a new one of the listed kind ends.
ENDS = {"p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                       "main nav ol p pre section table ul".split()),
        "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
        "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
        "option": frozenset(["option"])}
# Elements without article text, and words in class, id or role that mark such elements.
ASIDE = frozenset("aside button dialog footer form head menu nav".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup "
    "promo promoted promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "tags toolbar topbar widget".split())
PAGE = frozenset(["html", "body", "main", "article"])  # never left out by their names
# These tags always mark an aside; a form may enclose the whole page.
SURE = frozenset(f"<{tag}>" for tag in ASIDE - {"form"})
# Elements of an article, but never all of it.
PARTS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 header li ol p pre table tbody td th tr ul".split())
TEMPLATE_PAGES = 5  # pages that show a text to be part of a template


class Block:
    """A run of text in one block element: where it stands, what it says, how much of it is links."""

    __slots__ = ("path", "parts", "linked")

    def __init__(self, path: tuple[str, ...]):
        self.path, self.parts, self.linked = path, [], 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _label(text: str) -> str:
    """A short name for a text that no other text has."""
    return text if len(text) <= 200 else f"{text[:160]} {hashlib.blake2b(text.encode(), digest_size=16).hexdigest()}"


@lru_cache(100_000)
def _unnumbered(word: str) -> str:
    """A name without what numbers an element, as in ``post-17``, which would make every page unlike the others."""
    return _NUMBERED.sub(lambda m: m[1] + m[2] if m[2] else "", word).strip("-_")


def _name(tag: str, attributes: str) -> str:
    """Tag and the words of its class, id and role, like ``div.side-bar``."""
    if not attributes or tag in INLINE:
        return tag
    words = [_unnumbered(w) for _, value in _NAMES.findall(attributes) for w in value.strip("\"'").lower().split()]
    return ".".join([tag, *filter(None, words)])


@lru_cache(100_000)
def aside_marks(name: str) -> frozenset[str]:
    """What marks an element as an aside: its tag, like ``<nav>``, and words of its class, id and role.

    Words lose their digits and what follows the last listed part, so ``x-widget-title`` bears the mark ``x-widget``.
    """
    tag, *words = name.split(".")
    if tag in PAGE:
        return frozenset()
    ends = [(w, max((m.end() for m in re.finditer("[a-z]+", w) if m[0] in ASIDE_NAMES), default=0)) for w in words]
    marks = [re.sub(r"\d+", "", w[:end]) for w, end in ends if end]
    return frozenset([*marks, f"<{tag}>"] if tag in ASIDE else marks)


def is_aside(name: str, containers: frozenset[str]) -> bool:
    """Whether an element is an aside, where the marks in ``containers`` stand on elements with the article.

    One such mark clears no other: a widget with comments stays an aside where widgets hold the article.
    """
    return not aside_marks(name) <= containers


@lru_cache(100_000)
def path_marks(path: tuple[str, ...]) -> frozenset[str]:
    """All marks of asides on the elements of a path."""
    return frozenset().union(*map(aside_marks, path))


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order. Unclosed and crossed elements are closed as browsers do."""
    open_tags: list[tuple[str, str]] = []
    found, current, links = [], None, 0
    for token in _TOKEN.finditer(page):
        text = token[5]
        if text is not None:
            if current is None:
                current = Block(tuple(name for _, name in open_tags))
                found.append(current)
            current.parts.append(text)
            current.linked += len(text) * bool(links)
            continue
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
            if tag == "br" and current is not None:
                current.parts.append(" ")
            continue
        current, links = None, 0
        if token[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
            continue
        while open_tags and tag in ENDS.get(open_tags[-1][0], ()):
            open_tags.pop()
        if tag not in VOID:
            open_tags.append((tag, _name(tag, token[4])))
    return [b for b in found if any(not part.isspace() for part in b.parts)]


def walk(steps: Generator) -> object:
    """Run a recursive function written as a generator, which yields its calls; pages may be nested to any depth."""
    stack, result = [steps], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as end:
            stack.pop()
            result = end.value
    return result


# A wrapper's node is [name, optional, repeated, pages, text or None, characters outside links, children].
# A text node has the name "#"; its text is None once pages differ there.

def page_wrapper(found: list[Block]) -> list:
    """The wrapper that fits one page: its elements, with equal neighbours folded."""
    root = ["", False, False, 1, None, 0, []]
    last: list[list] = [root]
    before: tuple[str, ...] = ()
    for block in found:
        same = next((k for k, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
        # A block of the same path is a new element of the last name.
        same = min(same, len(block.path) - 1) if before == block.path else same
        del last[max(same, 0) + 1:]
        for name in block.path[len(last) - 1:]:
            node = [name, False, False, 1, None, 0, []]
            last[-1][6].append(node)
            last.append(node)
        text = block.text()
        last[-1][6].append(["#", False, False, 1, _label(text), max(0, len(text) - block.linked), []])
        before = block.path
    return walk(_fold(root))


def _fold(node: list) -> Generator:
    kids: list[list] = []
    for kid in node[6]:
        if kid[6]:
            kid = yield _fold(kid)
        if kids and kids[-1][0] == kid[0]:
            kids[-1] = yield _align(kids[-1], kid)
            kids[-1][2], kids[-1][3] = True, 1
        else:
            kids.append(kid)
    node[6] = kids
    return node


def align(a: list, b: list) -> list:
    """The wrapper that fits all that ``a`` or ``b`` fits."""
    return walk(_align(a, b))


def _align(a: list, b: list) -> Generator:
    kids = []
    left, right = a[6], b[6]
    names, others = [k[0] for k in left], [k[0] for k in right]
    steps = [("equal", 0, len(left), 0, len(right))] if names == others else \
        SequenceMatcher(None, names, others, autojunk=False).get_opcodes()
    for step, i, i_end, j, j_end in steps:
        if step == "equal":
            for x, y in zip(left[i:i_end], right[j:j_end]):
                kids.append((yield _align(x, y)) if x[6] or y[6] else _merged(x, y, []))
        else:
            kids += [[k[0], True, *k[2:]] for k in left[i:i_end] + right[j:j_end]]
    return _merged(a, b, kids)


def _merged(a: list, b: list, kids: list) -> list:
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3], a[4] if a[4] == b[4] else None, a[5] + b[5], kids]


def flat(wrapper: list) -> str:
    """The wrapper as JSON: its nodes from the root on, each with the number of its children."""
    rows, todo = [], [wrapper]
    while todo:
        node = todo.pop()
        rows.append([*node[:6], len(node[6])])
        todo += reversed(node[6])
    return json.dumps(rows)


def nested(text: str) -> list:
    """The wrapper that ``flat`` wrote."""
    top: list = []
    todo = [(top, 1)]
    for *node, n in json.loads(text):
        while len(todo[-1][0]) == todo[-1][1]:
            todo.pop()
        todo[-1][0].append([*node, []])
        todo.append((todo[-1][0][-1][6], n))
    return top[0]


def expression(wrapper: list) -> str:
    """The wrapper as a regular expression over tags and text slots."""
    def write(node: list) -> Generator:
        if node[0] == "#":
            body = "#PCDATA" if node[4] is None else json.dumps(node[4], ensure_ascii=False)
        else:
            parts = []
            for kid in node[6]:
                parts.append((yield write(kid)))
            body = "".join([f"<{node[0]}>" if node[0] else "", *parts, f"</{node[0]}>" if node[0] else ""])
        return f"({body})" + ("*" if node[1] and node[2] else "?" if node[1] else "+") if node[1] or node[2] else body
    return walk(write(wrapper))


def holds_article(found: list[Block]) -> dict[str, bool]:
    """For each mark of an aside on a page, whether the elements that bear it hold the page's article.

    They do with a ``main`` element in them, with most of the page's text outside links, or with most text of the
    ``article`` elements, unless these are mere teasers beside more text that no mark covers.
    """
    total = plain = in_articles = 0
    under, around, main = Counter(), Counter(), set()
    for block in found:
        size, marks, outer = max(0, len(block.text()) - block.linked), frozenset(), None
        for name in block.path:
            tag = name.split(".")[0]
            if tag == "main":
                main |= marks
            if tag == "article" and outer is None:
                outer = marks
            marks |= aside_marks(name)
        under.update(dict.fromkeys(marks, 0))
        if marks & SURE:
            continue
        total += size
        plain += 0 if marks else size
        under.update(dict.fromkeys(marks, size))
        if outer is not None:
            in_articles += size
            around.update(dict.fromkeys(outer, size))
    return {mark: mark in main or 2 * size > total or 2 * around[mark] > in_articles and 4 * around[mark] > plain
            for mark, size in under.items()}


def _texts(wrapper: list) -> Iterator[tuple[tuple[str, ...], list]]:
    """Text nodes of a wrapper and where they stand."""
    todo = [(wrapper, ())]
    while todo:
        node, path = todo.pop()
        for kid in node[6]:
            if kid[0] == "#":
                yield path, kid
            else:
                todo.append((kid, (*path, kid[0])))


def template_texts(wrapper: list) -> set[tuple[tuple[str, ...], str]]:
    """Texts that are the same on all of at least ``TEMPLATE_PAGES`` pages, and where they stand.

    None where nothing differs, as when a host has one article under several URLs.
    """
    found, differs = set(), False
    for path, node in _texts(wrapper):
        if node[4] is not None and not node[2] and node[3] >= TEMPLATE_PAGES:
            found.add((path, node[4]))
        elif node[5] and SURE.isdisjoint(path_marks(path)):
            differs = True
    return found if differs else set()


def article_containers(wrapper: list, votes: dict[str, list[int]], template: set) -> frozenset[str]:
    """Marks of asides that a host puts on elements with its article.

    ``votes`` has the pages with each mark and those where it holds the article. A mark on template text, like
    a long cookie notice, stays a mark.
    """
    size, fixed = Counter(), Counter()
    for path, node in _texts(wrapper):
        for mark in path_marks(path):
            size[mark] += node[5]
            fixed[mark] += node[5] * ((path, node[4]) in template)
    return frozenset(mark for mark, (pages, holds) in votes.items()
                     if mark not in SURE and 2 * holds > pages and 2 * fixed[mark] <= size[mark])


def article_path(wrapper: list, containers: frozenset[str], template: set) -> tuple[str, ...]:
    """Where the host keeps its article: ``article`` or ``main``, else what encloses all text that differs."""
    found: list[tuple[int, tuple[str, ...]]] = []
    path: list[str] = []

    def weigh(node: list) -> Generator:
        """Characters below a node outside asides; notes the elements that mark an article."""
        total = node[5]
        path.append(node[0])
        for kid in node[6]:
            if not is_aside(kid[0], containers):
                total += (yield weigh(kid)) if kid[6] else kid[5]
        if node[0].split(".")[0] in ("article", "main"):
            found.append((total, tuple(path[1:])))
        path.pop()
        return total

    walk(weigh(wrapper))
    best = max(found, key=lambda x: (x[0], len(x[1])), default=(0, ()))
    if best[0]:
        return best[1]
    common = None
    for path, node in _texts(wrapper):
        title = path and path[-1].split(".")[0] in ("h1", "h2")  # counts even as a link
        if (node[5] or title) and (path, node[4]) not in template and path_marks(path) <= containers:
            common = path if common is None else common[:next(
                (k for k, (a, b) in enumerate(zip(common, path)) if a != b), min(len(common), len(path)))]
    common = common or ()
    while common and common[-1].split(".")[0] in PARTS:
        common = common[:-1]
    return common


def main_text(found: list[Block], article: tuple[str, ...], template: set, containers: frozenset[str] = frozenset()) -> str:
    """Text of all blocks in the article's element but those in asides.

    Where that element is the whole page, the article goes from the first to the last text that is no template.
    """
    tag = article[-1].split(".")[0] if article else ""
    chosen = [b for b in found if b.path[:len(article)] == article
              or any(name.split(".")[0] in ("article", "main") for name in b.path)]
    whole_page = tag in ("", "html", "body") or not chosen and tag not in ("article", "main")
    # A page unlike its host's others has no such element.
    kept = [(b.path, text) for b in chosen or found
            if path_marks(b.path) <= containers and (text := b.text())]
    if whole_page:
        own = [k for k, (path, text) in enumerate(kept) if (path, _label(text)) not in template]
        kept = kept[own[0]:own[-1] + 1] if own else kept
    return "\n\n".join(text for _, text in kept)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``article``, ``template`` and ``containers`` (all JSON) from all pages with ``host`` and ``html``."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        votes: dict[str, dict[str, list[int]]] = {}
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                found = blocks(page.as_py())
                new = page_wrapper(found)
                wrappers[host] = align(wrappers[host], new) if host in wrappers else new
                _add_votes(votes.setdefault(host, {}), {m: (1, int(holds)) for m, holds in holds_article(found).items()})
        yield pa.RecordBatch.from_pydict({"host": pa.array(wrappers, pa.string()),
                                          "wrapper": pa.array(map(flat, wrappers.values()), pa.string()),
                                          "votes": pa.array(map(json.dumps, votes.values()), pa.string())})

    def combine(table: pa.Table) -> pa.Table:
        first, *rest = map(nested, sorted(table["wrapper"].to_pylist()))
        for other in rest:
            first = align(first, other)
        votes: dict[str, list[int]] = {}
        for more in table["votes"].to_pylist():
            _add_votes(votes, json.loads(more))
        template = template_texts(first)
        containers = article_containers(first, votes, template)
        return pa.table({"host": table["host"][:1], "article": [json.dumps(article_path(first, containers, template))],
                         "template": [json.dumps(sorted(template))], "containers": [json.dumps(sorted(containers))],
                         "expression": [expression(first)]})

    partial = pages.mapInArrow(learn, "host string, wrapper string, votes string")
    return partial.groupBy("host").applyInArrow(
        combine, "host string, article string, template string, containers string, expression string")


def _add_votes(votes: dict[str, list[int]], more: dict) -> None:
    for mark, (pages, holds) in more.items():
        own = votes.setdefault(mark, [0, 0])
        own[0] += pages
        own[1] += holds


@lru_cache(10_000)
def _decoded(article: str, template: str, containers: str) -> tuple[tuple[str, ...], set, frozenset[str]]:
    return (tuple(json.loads(article)), {(tuple(path), text) for path, text in json.loads(template)},
            frozenset(json.loads(containers)))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` of the article and ``n_chars``, its length.

    Blocks are joined by an empty line. A page without article text, or null, has an empty text. Pages
    with a null URL, or one without ``://``, count as one host. Other columns are left out.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    wrappers = saved(host_wrappers(rows.select("host", "html")), "wrappers").drop("expression")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrapper = zip(*(batch[c].to_pylist() for c in ("article", "template", "containers")))
            texts = [main_text(blocks(page.as_py()), *_decoded(*learned)) for page, learned in zip(batch["html"], wrapper)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.join(wrappers, "host").select("id", "url", "html", "article", "template", "containers").mapInArrow(
        extract, f"id {id_type}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_text_table(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(table_scan(spark, root, "pages"))
