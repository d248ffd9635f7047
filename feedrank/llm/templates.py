"""Main text of web pages, by deducing each host's page template from token occurrences.

Tokens are a page's elements, told apart by their path, and its blocks of text. Tokens that occur on
the same pages of a host form an equivalence class. A class with elements in it is a layout or a part
of one, and its texts are template; broken or unusual pages only form further classes. Classes nest:
an element's path names the elements around it, so it occurs on some of their pages or on all. The
text that varies leads through the nested elements to the innermost slot around all of it. That slot
is the article, and all of its text is kept, also what other pages repeat.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from itertools import takewhile

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm.common import read
from feedrank.session import cut

#: Every alternative matches once it has begun, if need be up to the end of the page, so a page is read in one pass.
#: A quote that is never closed ends with its tag.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:[\"'][^>]*+)?)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|([^<]+|<)",
                    re.S | re.I)
#: Elements that make up a path. Text in one of them, or after a BREAKS element, starts a new block.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl",
              "table", "tbody", "figure", "details", "dialog", "fieldset", "menu", "blockquote"}
BREAKS = CONTAINERS | {"p", "br", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "address",
                       "figcaption", "summary", "caption", "option", "center", "head"}
#: Elements around a whole page, as is the empty path.
PAGE_TAGS = {"", "html", "body"}
#: Elements, and words in class, id or role, that are never part of an article.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|replies|reply|respond|disqus|sidebar|menu|nav\w*|"
                         r"breadcrumbs?|footer|header|masthead|cookies?|consent|notice|newsletter|subscribe|popup|modal|share|sharing|"
                         r"social|related|widget|pagination|pager|login|search|complementary|contentinfo|toolbar)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements nested deeper than this have the path of the element around them.
DEEPEST = 60
#: A class is template if it occurs on so many pages, and on this part of the host's pages.
LEAST_PAGES, LEAST_PART = 3, 0.01
#: Texts of a class that make up this part of its pages' text are copies of one article, not template.
COPIES = 0.8
#: Stands for all hosts together. What is template there is template on each host, however few pages it has.
ANY_HOST = "*"
#: Characters of all hosts' templates up to which they are broadcast.
BROADCAST_CHARS = 50_000_000


def blocks(source: str) -> tuple[Counter, list[tuple[str, str, bool, int]]]:
    """Element paths with their counts, and the blocks of text in page order.

    A block is (path, text, aside, characters inside links). A headline that is a link counts as text. Character references are decoded after
    the markup is gone. Unclosed elements end with the element around them.
    """
    paths, found, stack, opened = Counter(), [], [("", False, "")], Counter()
    parts, linked, in_link, in_headline = [], 0, False, False

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append((stack[-1][0], text, stack[-1][1], min(linked, len(text))))
        parts.clear()
        linked = 0

    for token in MARKUP.finditer(source):
        closing, tag, names, text = token[2], (token[3] or "").lower(), token[4], token[5]
        if text is not None:
            parts.append(text)
            linked += len(text) * (in_link and not in_headline)
        elif tag == "a":
            in_link = not closing
        elif tag in BREAKS:
            end_block()
            in_headline = tag in ("h1", "h2") and not closing
            if tag not in CONTAINERS:
                continue
            if closing:
                while opened[tag]:
                    ended = stack.pop()[2]
                    opened[ended] -= 1
                    if ended == tag:
                        break
            elif not names.rstrip().endswith("/"):
                called = " ".join(a or b or c for _, a, b, c in NAMES.findall(names))
                label = re.sub(r"[\W\d_]+", "-", called).strip("-").lower()
                path = stack[-1][0]
                if len(stack) <= DEEPEST:
                    path += f"/{tag}{'.' + label if label else ''}"
                    paths[path] += 1
                stack.append((path, stack[-1][1] or tag in ASIDE_TAGS or bool(called and ASIDE_NAMES.search(called)), tag))
                opened[tag] += 1
    end_block()
    return paths, found


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 8


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; pages without one share the empty host."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#:]*)", 1), F.lit("")))


def _text_token(path: str, text: str) -> str:
    return f"{path} {_digest(text)}"


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and token: pages with it, its occurrences, a value that identifies the set of pages, and characters.

    The value combines hashes of the pages, so equal sets have equal values. Characters are a text's
    own, or for an element all of its pages'. Pages without elements have no template and are left out.
    """
    for batch in batches:
        rows: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for page, host, source in zip(batch["page"], batch["host"], batch["html"], strict=True):
            paths, found = blocks(source)
            if not paths:
                continue
            mark = xxhash.xxh3_64_intdigest(str(page)) >> 1
            texts = Counter((path, text) for path, text, aside, _ in found if not aside)
            whole = sum(len(text) * n for (_, text), n in texts.items())
            tokens = [(path, n, whole) for path, n in paths.items()]
            tokens += [(_text_token(path, text), n, len(text) * n) for (path, text), n in texts.items()]
            for name in (host, ANY_HOST):
                for token, count, chars in tokens:
                    row = rows[name, token]
                    row[0] += 1
                    row[1] += count
                    row[2] ^= mark
                    row[3] += chars
        yield pd.DataFrame([(*k, *v) for k, v in rows.items()], columns=["host", "token", "pages", "times", "vector", "chars"])


def deduce_templates(pages: DataFrame, page: str, url: str, source: str) -> DataFrame:
    """One row per host, ``*`` for all together: (host, elements that occur once a page, fixed texts as digests).

    Only sums per host and token are shuffled, never pages, so a host of any size is no burden.
    """
    tokens = (pages.select(F.col(page).alias("page"), host_of(F.col(url)).alias("host"), F.coalesce(source, F.lit("")).alias("html"))
              .mapInPandas(_occurrences, "host string, token string, pages long, times long, vector long, chars long")
              .groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in ("pages", "times", "chars")], F.bit_xor("vector").alias("vector")))
    is_text = F.col("token").contains(" ")
    classes = cut(tokens.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "vector", "pages").agg(
        F.max(F.when(~is_text, F.col("chars"))).alias("whole"), F.sum(F.when(is_text, F.col("chars")).otherwise(0)).alias("same"),
        F.collect_list(F.when(~is_text & (F.col("times") == F.col("pages")), F.col("token"))).alias("elements"),
        F.collect_list(F.when(is_text, F.col("token"))).alias("fixed")).where("whole is not null"))
    most = classes.groupBy("host").agg((F.max("pages") * LEAST_PART).alias("least"))
    fixed = F.when(F.col("same") < COPIES * F.col("whole"), F.col("fixed"))
    return (classes.join(most, "host").where("pages >= least").groupBy("host")
            .agg(F.flatten(F.collect_list("elements")).alias("elements"), F.flatten(F.collect_list(fixed)).alias("fixed")))


def article_of(source: str, elements: Set[str], fixed: Set[str]) -> str:
    """All text of the article's slot, one line per block; menus and the like left out.

    The slot is the innermost of ``elements`` around all varying text. Only blocks of mere links can
    lie outside it. Where no element but the page's body is around that text, the slot reaches from
    the first varying block to the last one. A page without varying text has no slot, and no article.
    """
    kept = [(path, text, linked, _text_token(path, text) not in fixed) for path, text, aside, linked in blocks(source)[1] if not aside]
    steps = [path.split("/") for path, text, linked, varies in kept if varies and linked < len(text)]
    shared = [s[0] for s in takewhile(lambda s: len(set(s)) == 1, zip(*steps))]
    slot = next((path for i in range(len(shared), 1, -1) if (path := "/".join(shared[:i])) in elements), "")
    inside = [(text, varies) for path, text, _, varies in kept if f"{path}/".startswith(f"{slot}/")]
    varying = [i for i, (_, varies) in enumerate(inside) if varies]
    if not varying:
        return ""
    if slot.rsplit("/", 1)[-1].split(".")[0] in PAGE_TAGS:
        inside = inside[varying[0]:varying[-1] + 1]
    return "\n".join(text for text, _ in inside)


def extract_articles(pages: DataFrame, page: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """(page, url, text) of every page. Null and empty pages have an empty text.

    Repeated rows each come back, and an empty table gives an empty result. Markup that is never closed
    ends with the page. Other columns are ignored, whatever their names.
    """
    templates = cut(deduce_templates(pages, page, url, source))
    chars = templates.agg(F.sum(F.length(F.array_join(F.concat("elements", "fixed"), " ")))).first()[0] or 0
    by_host = templates.withColumnRenamed("host", "_host")
    rows = (pages.select(F.col(page), F.col(url), F.col(source).alias("_source"), host_of(F.col(url)).alias("_host"))
            .join(F.broadcast(by_host) if chars <= BROADCAST_CHARS else by_host, "_host", "left"))
    shared = templates.where(F.col("host") == ANY_HOST).first()
    all_elements, all_fixed = (frozenset(shared[c] if shared else ()) for c in ("elements", "fixed"))

    @F.pandas_udf(T.StringType())
    def article_text(source: pd.Series, elements: pd.Series, fixed: pd.Series) -> pd.Series:
        known = [[all_of.union(own if own is not None else ()) for own in column]
                 for all_of, column in ((all_elements, elements), (all_fixed, fixed))]
        return pd.Series([article_of(page or "", *sets) for page, *sets in zip(source, *known, strict=True)], dtype=object)

    return rows.select(page, url, article_text("_source", "elements", "fixed").alias("text"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    texts = extract_articles(read(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
