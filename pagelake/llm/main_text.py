"""Main text of web pages from a graphical model over the page's element tree.

Every element is content or not. Its own features (tag, length of its text,
share of links, long texts before and after it) speak for either, and so do the
part of the page that its markup names and its parent, through the chance that
a child differs from it. Sum-product message passing, once up and once down the
tree, gives each element's probability of being content given the whole page,
and the text of the likely ones is kept. The tables of the model are counts
over pages whose markup says which part is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.sources.tables import table

_ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|textarea|title|iframe|noscript|noembed|noframes|template|xmp)\b" + _ATTRIBUTES + r">.*?(?:</\1\b[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)" + _ATTRIBUTES + r">"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!?][^>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Elements that stand within a line of text, and those without an end tag.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a start tag ends if it is open: the element, and where the search stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Tags, and words in class, id and role, that name a part of the page beside its content.
OTHER_TAGS = frozenset("head nav header footer aside form button select dialog menu object svg canvas".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus disclaimer footer "
    "header masthead menu nav navbar navigation newsletter notice pagination popup promo recommended related reply replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_TAGS = frozenset({"article", "main"})
#: Tags of a page's large parts: a form around one of them wraps the page and asks for nothing itself.
PART_TAGS = frozenset("article main nav header footer h1".split())
#: Tags that only group others, and so say nothing about what they hold.
PLAIN_TAGS = frozenset("page html body div section center table tbody tr td".split())
CONTENT_WORDS = frozenset("article body content entry main page post story text".split())
#: Names that tell an element's layout or topic, not what it is: has-sidebar, tag-social.
_ASIDE = re.compile("(?:has|with|no|without|tag|category)[-_]")

#: A page of the usual kind, from which the model takes its counts if no given page has an article.
USUAL_PAGE = (
    "<html><head><title>A title</title></head><body><nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav><div class=ad>Buy this</div><article><h1>A title</h1>"
    + f"<p>{'Some words of a text. ' * 3}<p>{'Some words of a text. ' * 9}<p>{'Some words of a text. ' * 20}<h2>More</h2><p>{'Some words of a text. ' * 6}<ul><li>A short point</ul>"
    + "</article><footer><p>All rights reserved</p></footer></body></html>"
)

_NAMED = {"none": "named", "outside": "named", "content": "named content", "other": "other"}
_LIMIT = 3.0
_SURE = 12.0
#: Characters without links that make a text long, and the share of a page's text that articles need to stand for it.
_LONG = 60
_ARTICLE_SHARE = 0.25


def _names_other(attributes: str) -> bool:
    """Whether an element's class, id and role speak of something beside the content, and none just of content."""
    names = [n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split() if not _ASIDE.match(n)]
    words = [set(_WORD.findall(n)) for n in names]
    return any(w & OTHER_WORDS for w in words) and not any(w and w <= CONTENT_WORDS for w in words)


class Page:
    """Elements of a page in order: parent, tag and region; and its text in parts."""

    def __init__(self, source: str):
        self.parents, self.tags = [-1], ["page"]
        self.names_other = [False]
        self.parts: list[tuple[int, str]] = []
        self.length, self.linked = [0], [0]
        opened, links, at = [("page", 0)], 0, 0
        for found in _MARKUP.finditer(source):
            if found.start() > at:
                self._text(opened[-1][1], source[at : found.start()], links)
            at = found.end()
            tag = found[4] or found[7]
            if not tag:
                continue
            tag, closing, attributes = tag.lower(), found[3] or found[6], found[5] or found[8] or ""
            if tag not in INLINE:
                self.parts.append((-1, " "))
            if closing:
                if any(name == tag for name, _ in opened[1:]):
                    while opened[-1][0] != tag:
                        links -= opened.pop()[0] == "a"
                    links -= opened.pop()[0] == "a"
                continue
            if tag in VOID:
                continue
            ended, stop = ENDS.get(tag, (set(), set())) if tag in ENDS else ({"p"} if tag not in INLINE else {"a"} if tag == "a" else set(), {"td", "th", "button", "table"})
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth][0] in ended:
                    links -= sum(name == "a" for name, _ in opened[depth:])
                    del opened[depth:]
                    break
                if opened[depth][0] in stop:
                    break
            links += tag == "a"
            opened.append((tag, self._element(tag, attributes, opened[-1][1])))
        if at < len(source):
            self._text(opened[-1][1], source[at:], links)
        self._sum_up()
        self._find_regions()

    def _element(self, tag: str, attributes: str, parent: int) -> int:
        other = "=" in attributes and tag not in ("html", "body") and _names_other(attributes)
        if tag in INLINE and not other:
            return parent
        self.names_other.append(other)
        self.parents.append(parent)
        self.tags.append(tag)
        self.length.append(0)
        self.linked.append(0)
        return len(self.parents) - 1

    def _text(self, element: int, text: str, links: int) -> None:
        if "&" in text:
            text = html.unescape(text)
        self.parts.append((element, text))
        size = len(text)
        self.length[element] += size
        if links:
            self.linked[element] += size

    def _sum_up(self) -> None:
        """Text and links of whole subtrees, and which elements hold a large part of the page."""
        self.all_length, self.all_linked = list(self.length), list(self.linked)
        self.holds_part = [False] * len(self.parents)
        for x in range(len(self.parents) - 1, 0, -1):  # an element's children come after it
            parent = self.parents[x]
            self.all_length[parent] += self.all_length[x]
            self.all_linked[parent] += self.all_linked[x]
            if self.holds_part[x] or self.tags[x] in PART_TAGS:
                self.holds_part[parent] = True

    def _find_regions(self) -> None:
        """What the markup says of each element.

        ``content`` is within an article, or within a main element if articles
        hold little of the text. Then everything else is ``outside``. ``other``
        is a part of another kind. Articles among such parts, like readers'
        comments, count only where the page has no others.
        """
        size = range(1, len(self.parents))
        apart = [False] * len(self.parents)
        other = [tag in OTHER_TAGS and not (tag == "form" and held) for tag, held in zip(self.tags, self.holds_part)]
        for x in size:
            apart[x] = apart[self.parents[x]] or other[x] or self.names_other[x]
        plain = [n - linked for n, linked in zip(self.all_length, self.all_linked)]
        all_plain = plain[0] - sum(plain[x] for x in size if other[x] and not apart[self.parents[x]])
        starts: set[int] = set()
        for tag, anywhere in (("article", False), ("main", False), ("main", True), ("article", True)):
            found = {x for x in size if self.tags[x] == tag and not self.names_other[x] and (anywhere or not apart[x])}
            held = sum(plain[x] for x in found)
            if held and (anywhere or held >= _ARTICLE_SHARE * all_plain):
                starts = found
                break
        self.regions, self.named = ["outside" if starts else "none"] * len(self.parents), [False] * len(self.parents)
        for x in size:
            parent = self.parents[x]
            if x in starts and (self.regions[parent] != "content" or not self.named[parent]):
                self.regions[x] = "content"
            else:
                self.regions[x] = "other" if other[x] else self.regions[parent]
                self.named[x] = self.named[parent] or self.names_other[x]

    def _near(self) -> list[int]:
        """On how many sides an element, or else the closest one around it, has a long text beside it."""
        size = len(self.parents)
        long = [n - linked >= _LONG and 2 * linked < n for n, linked in zip(self.all_length, self.all_linked)]
        near = [0] * size
        for order in (range(1, size), range(size - 1, 0, -1)):
            passed = [False] * size
            for x in order:
                near[x] += passed[self.parents[x]]
                passed[self.parents[x]] |= long[x]
        for x in range(1, size):
            near[x] = near[x] or near[self.parents[x]]
        return near

    def features(self) -> list[tuple[str, str, str, str]]:
        """Per element: its region, its tag, a class of text length and link share, and long texts beside it.

        Within elements whose names speak of something else, a content region is
        called ``named content`` and a plain one ``named``. Headings are one tag,
        and a tag that mostly holds links is one of its own.
        """
        found = []
        for x, near in enumerate(self._near()):
            tag, n = self.tags[x], self.length[x]
            tag = "" if tag in PLAIN_TAGS else "heading" if len(tag) == 2 and tag[0] == "h" and tag[1] in "123456" else tag
            if tag and 2 * self.all_linked[x] > self.all_length[x]:
                tag += " of links"
            region = _NAMED[self.regions[x]] if self.named[x] and self.regions[x] in _NAMED else self.regions[x]
            found.append((region, tag, f"{min(n, 400).bit_length() // 2}:{3 * self.linked[x] // n}" if n else "", str(near)))
        return found

    def text(self, keep: list[bool]) -> str:
        """The kept elements' text; white space, and any border of a block, is one space."""
        return " ".join("".join(t for element, t in self.parts if element < 0 or keep[element]).split())


#: Kinds of features. The region is what labels a page, so only its names are learned from.
KINDS = ("region", "tag", "text", "near")


def counts_of(page: Page) -> Counter:
    """What a labelled page adds to the model's tables.

    A page labels itself through elements for articles; a page without any says nothing.
    """
    if "content" not in page.regions:
        return Counter()
    labels = [region == "content" for region in page.regions]
    found: Counter = Counter()
    for label, parent, features in zip(labels, page.parents, page.features()):
        found["label", "", label] += 1
        for kind, value in zip(KINDS, features):
            found[kind, value, label] += value != ""
        if parent >= 0:
            found["child", str(int(labels[parent])), label] += 1
    return found


class ContentModel:
    """Log-odds of the features and parent-child potentials, from summed counts."""

    def __init__(self, counts: dict[tuple[str, str, bool], int]):
        counts = counts or counts_of(Page(USUAL_PAGE))
        total = {label: counts.get(("label", "", label), 0) + 2 for label in (False, True)}
        self.odds: dict[tuple[str, str], float] = {("region", "other"): -_SURE, ("region", "outside"): -_SURE, ("region", "content"): _SURE / 2}
        # Names speak against content as far as the labelled pages have such elements outside of it.
        inside, outside = (counts.get(("region", value, label), 0) for value, label in (("named content", True), ("named", False)))
        self.odds["region", "named"] = self.odds["region", "named content"] = -_SURE * (outside + 1) / (inside + outside + 1)
        for kind, value in {(k, v) for k, v, _ in counts if k in KINDS[1:]}:
            rate = [(counts.get((kind, value, label), 0) + 1) / total[label] for label in (False, True)]
            self.odds[kind, value] = max(-_LIMIT, min(_LIMIT, log(rate[1] / rate[0])))
        self.child = []
        for parent in (0, 1):
            seen = [counts.get(("child", str(parent), label), 0) for label in (False, True)]
            all_seen = sum(seen) + 1
            self.child.append([(s + 0.05 * all_seen) / (1.1 * all_seen) for s in seen])

    def content(self, page: Page) -> list[bool]:
        """Whether each element is content with a probability of more than a half."""
        get = self.odds.get
        own = [exp(sum(get(feature, 0.0) for feature in zip(KINDS, features))) for features in page.features()]
        return [b > 1 for b in self.marginals(page.parents, own)]

    def marginals(self, parents: list[int], own: list[float]) -> list[float]:
        """Each element's odds of being content given the whole tree, from the odds of its own features."""
        (stay0, to1), (to0, stay1) = self.child
        below, upward = list(own), [1.0] * len(own)
        for x in range(len(own) - 1, 0, -1):
            b = below[x]
            upward[x] = (to0 + stay1 * b) / (stay0 + to1 * b)
            below[parents[x]] = min(1e100, max(1e-100, below[parents[x]] * upward[x]))
        belief = below
        for x in range(1, len(own)):
            above = belief[parents[x]] / upward[x]
            belief[x] = min(1e100, max(1e-100, belief[x] * (to1 + stay1 * above) / (stay0 + to0 * above)))
        return belief


def fit(pages: DataFrame, sample: int = 2000) -> ContentModel:
    """Count over at most ``sample`` pages, picked by a hash of ``page_id``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sum((counts_of(Page(source or "")) for source in batch.column(0).to_pylist()), Counter())
            rows = [{"kind": k, "value": v, "label": y, "n": n} for (k, v, y), n in found.items()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(sample)
    used = pages.join(F.broadcast(chosen), "page_id").select("html")
    rows = used.mapInArrow(count, "kind string, value string, label boolean, n long").groupBy("kind", "value", "label").agg(F.sum("n").alias("n")).collect()
    return ContentModel({(r["kind"], r["value"], r["label"]): r["n"] for r in rows})


def main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row.

    Null and empty pages, and pages without content, give an empty text.
    Repeated rows stay repeated; other columns are not used.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = []
            for source in batch.column(2):
                page = Page(source.as_py() or "")
                texts.append(page.text(model.content(page)))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, tables, "pages")
    return main_text(pages, fit(pages))
