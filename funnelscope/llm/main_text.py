"""The main text of web pages, by site style trees.

All pages of a host share templates.  Merging their element trees shows what
each branch holds over the host's pages.  Every phrase, every link target and
every layout of a branch is measured on its own: one that is on most pages is
template, one that is on a single page is content.  So a menu is found even if
it lists other entries on every page.  The importance of a branch is the mean of
1 minus the entropy of its parts over the pages, between 0 and 1.  Branches of low
importance are removed from each page, and so are those that markup itself
declares to be navigation, adverts, forms, comments and the like.  What markup
declares to be the article stays, and so do the branches around it, whatever
their names.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.tables import stored

#: A branch needs this many different pages before its entropy means anything.
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.4
#: Weight of layout against phrases and links in a branch's importance.
LAYOUT_WEIGHT = 0.1
#: Up to so many template branches of a host travel with each of its pages; of more, only the page's own.
MOST_SHARED = 500
#: A page without a declared article is read again if its softly named branches hold so many times the text it kept.
MOSTLY_DROPPED = 10

#: A tag up to its end, first with and then without regard to quotes.
_TAG = re.compile(r"</?[a-z](?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(>?)", re.I)
_LOOSE_TAG = re.compile(r"</?[a-z][^>]*+(>?)", re.I)
#: Elements whose content is not markup.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in
       "script style noscript template textarea iframe svg title".split()}
_NAME = re.compile(r"[a-z][a-z0-9:-]*", re.I)
_ATTRIBUTE = re.compile(
    r"\b(class|id|role|hidden|href|src)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that end an open paragraph, item or cell of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
SCOPE = set("article aside body div dl footer header main nav ol section table ul".split())

#: Branches that never hold the article, by element and by name.
NOISE_TAGS = set("aside button dialog footer head menu nav select".split())
NOISE_WORDS = set("""ad ads advert adverts advertisement advertising alert breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation
    newsletter pagination popup promo promotion share sharing social sponsor sponsored subscribe""".split())
#: Names that layout wrappers around an article can have as well.
SOFT_WORDS = set("form notice notices related search sidebar toolbar widget".split())
#: "has-sidebar" describes a page with one.
DESCRIBES = {"has", "with", "no", "is", "content", "wrap"}
#: These frame a page, but belong to the text inside an article.
PAGE_FRAME = {"header", "banner", "masthead"}
ARTICLE = {"article", "main"}
SURE, SOFT = 2, 1


def _named(value: str, words: set[str]) -> bool:
    """Whether one of the names in an attribute is a word of the set or a kind of it, as site-footer is of footer."""
    for name in value.split():
        parts = [w.lower() for w in _LABEL_WORD.findall(name)]
        if parts and parts[-1] in words and not (len(parts) > 1 and parts[0] in DESCRIBES):
            return True
    return False


@lru_cache(maxsize=4096)
def _element(tag: str) -> tuple[str, str, int, bool, str]:
    """(name, label, noise, frame, link) of a start tag; the label is its look in the style tree."""
    name = _NAME.search(tag).group().lower()
    label, names, hidden, link = name, "", False, ""
    for key, *values in _ATTRIBUTE.findall(tag[len(name) + 1:]):
        key, value = key.lower(), next(filter(None, values), "")
        if key == "hidden":
            hidden = True
        elif key in ("href", "src"):
            link = value
        else:
            label += "." + re.sub(r"\d+", "#", value)
            names += " " + value
    if name in ("html", "body", "main"):
        return name, name, 0, False, link
    if name == "article":  # comments are often articles of their own
        return name, label, SURE if _named(names, {"comment", "comments"}) else 0, False, link
    noise = SURE if hidden or name in NOISE_TAGS or _named(names, NOISE_WORDS) else \
        SOFT if name == "form" or _named(names, SOFT_WORDS) else 0
    return name, label, noise, name == "header" or _named(names, PAGE_FRAME), link


def _digest(*parts) -> int:
    """A signed 64-bit hash."""
    value = xxhash.xxh3_64_intdigest("\0".join(map(str, parts)).encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


class _Page:
    """A page's element tree, read in one pass over its text.

    Elements are numbered as they open, so parents come first.  pieces holds all
    text as (block, element, text).
    """

    def __init__(self, page: str):
        self.page = page
        self.parent, self.name, self.label, self.noise, self.path = [-1], [""], [""], [0], [0]
        self.layout: list[list[str]] = [[]]
        self.links: list[tuple[int, str]] = []
        self.pieces: list[tuple[int, int, str]] = []
        self.block, self.stack, self.open = 0, [0], {}
        self._read()

    def _start(self, tag: str) -> None:
        name, label, noise, frame, link = _element(tag) if len(tag) < 500 else _element.__wrapped__(tag)
        if link:
            self.links.append((self.stack[-1], link))
        if name == "br":
            self.pieces.append((self.block, self.stack[-1], " "))
        if name in VOID or (name in INLINE and not noise):
            return
        if name not in INLINE:
            self.block += 1
            if self.name[self.stack[-1]] == "head":  # its end tag may be left out
                self._close("head")
            closes = CLOSES.get(name, {"p"})
            while any(self.open.get(c) for c in closes):
                near = next((self.name[i] for i in reversed(self.stack)
                             if self.name[i] in closes or self.name[i] in SCOPE), "")
                if near not in closes:
                    break
                self._close(near)
            self.layout[self.stack[-1]].append(label)
        above = self.stack[-1]
        in_article = name in ARTICLE or self.in_article(above)
        self.parent.append(above)
        self.name.append(name)
        self.label.append(label)
        self.noise.append(noise or (SOFT if frame and not in_article else 0))
        self.path.append(_digest(self.path[above], label))
        self.layout.append([])
        self.stack.append(len(self.name) - 1)
        self.open[name] = self.open.get(name, 0) + 1

    def in_article(self, element: int) -> bool:
        """Only while reading, for elements that are still open."""
        return any(self.open.get(name) for name in ARTICLE) and element > 0

    def _close(self, name: str) -> None:
        """End the innermost open element of this name, and those inside it."""
        while self.open.get(name):
            done = self.name[self.stack.pop()]
            self.open[done] -= 1
            if done == name:
                break

    def _read(self) -> None:
        page, at, tag = self.page, 0, _TAG
        while at < len(page):
            start = page.find("<", at)
            start = len(page) if start < 0 else start
            if start > at:
                self.pieces.append((self.block, self.stack[-1], html.unescape(page[at:start])))
            if start == len(page):
                break
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = len(page) if end < 0 else end + 3
                continue
            if page.startswith(("<!", "<?"), start):
                end = page.find(">", start)
                at = len(page) if end < 0 else end + 1
                continue
            match = tag.match(page, start)
            if match and not match[1] and tag is _TAG:
                tag = _LOOSE_TAG  # a quote that nothing ends; from here on quotes count as any character
                match = tag.match(page, start)
            if not match:
                self.pieces.append((self.block, self.stack[-1], "<"))
                at = start + 1
                continue
            at = match.end()
            if not match[1]:
                break  # the page ends inside a tag
            token = match[0]
            name = _NAME.search(token).group().lower()
            if token[1] != "/":
                if name in RAW:
                    end = RAW[name].search(page, at)
                    at = end.end() if end else len(page)
                else:
                    self._start(token)
            elif name not in INLINE:
                self.block += 1
                self._close(name)
            elif self.name[self.stack[-1]] == name:  # only inline noise is ever open
                self._close(name)

    def dropped(self, template: frozenset[int]) -> list[bool]:
        """Which elements are not part of the main text."""
        noise, out, inside = list(self.noise), [True] * len(self.name), [False] * len(self.name)
        sizes = [0] * len(self.name)
        for _, element, text in self.pieces:
            sizes[element] += len(text.strip())
        whole = list(sizes)
        for i in range(len(self.name) - 1, 0, -1):
            whole[self.parent[i]] += whole[i]
        sure = [False] * len(self.name)
        for i in range(1, len(self.name)):
            above = self.parent[i]
            sure[i] = sure[above] or noise[i] == SURE
            inside[i] = inside[above] or self.name[i] in ARTICLE

        def keep_around(element: int) -> None:
            while element > 0:
                noise[element] = 0
                element = self.parent[element]

        def drop() -> int:
            """Fill out; returns the size of the text that stays."""
            out[0] = False
            for i in range(1, len(self.name)):
                # Inside an article only branches with a look of their own can be template.
                plain = self.name[i] in ARTICLE or inside[i] and self.label[i] == self.name[i]
                out[i] = out[self.parent[i]] or noise[i] > 0 or self.path[i] in template and not plain
            return sum(size for size, gone in zip(sizes, out) if not gone)

        articles = [i for i in range(1, len(self.name)) if self.name[i] in ARTICLE and not sure[i] and whole[i]]
        if articles:
            keep_around(max(articles, key=whole.__getitem__))
        kept = drop()
        if not articles:
            soft = [i for i in range(len(self.name)) if out[i] and not sure[i] and self.path[i] not in template]
            if sum(sizes[i] for i in soft) > MOSTLY_DROPPED * kept:
                keep_around(max(soft, key=sizes.__getitem__))
                drop()
        return out

    def text(self, template: frozenset[int] = frozenset()) -> str:
        gone, lines, last = self.dropped(template), [], -1
        for block, element, text in self.pieces:
            if not gone[element]:
                if block != last:
                    lines.append([])
                    last = block
                lines[-1].append(text)
        return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))

    def features(self) -> set[tuple[int, bool, int]]:
        """(path, is layout, feature) of every branch that holds text or links itself."""
        out = set()
        for _, element, text in self.pieces:
            if text := " ".join(text.split()):
                out.add((self.path[element], False, _digest("text", text)))
        for element, link in self.links:
            out.add((self.path[element], False, _digest("link", link)))
        held = {path for path, *_ in out}
        out |= {(path, True, _digest(*sorted(set(labels)))) for path, labels in zip(self.path, self.layout)
                if path in held}
        return out


def parse(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The page's main text, one line per block, without the template's branches."""
    return _Page(page or "").text(template)


def branch_importance(pages: DataFrame) -> DataFrame:
    """(host, path, pages, importance) over pages (host, html), for branches that hold text or links.

    Copies of a page count once, so that an article carried by many addresses
    does not pass for template.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for host, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = _Page(text.as_py() or "")
                key = _digest(page.text())
                rows += [(host, key, *feature) for feature in page.features()]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["host", "page", "path", "is_layout", "feature"])

    seen = stored(pages.where("host <> ''").select("host", "html").mapInArrow(
        run, "host string, page long, path long, is_layout boolean, feature long").distinct(), "page-features")
    sizes = seen.groupBy("host", "path").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    features = seen.groupBy("host", "path", "is_layout", "feature").agg(F.count(F.lit(1)).alias("n"))
    # A feature on n of all pages has the entropy log(n) / log(pages); each page weighs the same.
    spread = F.col("n") * (1 - F.log("n") / F.log("pages"))
    mean = lambda layout: F.coalesce(
        F.sum(F.when(F.col("is_layout") == layout, spread)) / F.sum(F.when(F.col("is_layout") == layout, F.col("n"))),
        F.lit(0.0))
    return features.join(sizes, ["host", "path"]).groupBy("host", "path").agg(
        F.first("pages").alias("pages"),
        (LAYOUT_WEIGHT * mean(True) + (1 - LAYOUT_WEIGHT) * mean(False)).alias("importance"))


def _own_templates(pages: DataFrame, branches: DataFrame) -> DataFrame:
    """(row, template): the template branches (host, path) that each of pages (row, host, html) has itself."""

    def run(batches):
        for batch in batches:
            rows = []
            for row, host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                rows += [(row, host, path) for path in set(_Page(page.as_py() or "").path)]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.string(), pa.int64()])],
                ["row", "host", "path"])

    paths = pages.select("row", "host", "html").mapInArrow(run, "row long, host string, path long")
    return paths.join(branches, ["host", "path"]).groupBy("row").agg(F.collect_set("path").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html).

    text has one line per block, with character references decoded and runs of
    white space turned into one space.  It is empty for a null or empty page and
    for one without main text.  Pages without a readable host have no template
    and are judged by their markup alone.  Repeated rows are each returned;
    other columns are not read.  Unclosed and misnested tags are read as browsers
    do: a new paragraph or item ends the last one.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"),
                         F.coalesce(host, F.lit("")).alias("host"))
    branches = stored(branch_importance(pages).where(
        (F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES)).select("host", "path"),
        "site-templates")
    sizes = branches.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    large = stored(sizes.where(F.col("n") > MOST_SHARED).select("host"), "large-templates")
    shared = branches.join(large, "host", "left_anti").groupBy("host").agg(F.collect_set("path").alias("template"))
    columns = ["page_id", "url", "html", "template"]
    if large.isEmpty():
        templated = pages.join(shared, "host", "left").select(columns)
    else:
        # Written once, so that a page keeps its row number.
        wide = stored(pages.join(large, "host", "left_semi").withColumn("row", F.monotonically_increasing_id()),
                      "pages-of-large-templates")
        templated = pages.join(large, "host", "left_anti").join(shared, "host", "left").select(columns).unionByName(
            wide.join(_own_templates(wide, branches), "row", "left").select(columns))
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema

    def run(batches):
        for batch in batches:
            texts = [parse(page.as_py(), frozenset(template or ()))
                     for page, template in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return templated.mapInArrow(run, schema)
