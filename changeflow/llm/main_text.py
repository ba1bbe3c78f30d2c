"""Main text of web pages: the run of words and tags with the greatest total score.

Words score for the main text and tags against it, each kind of tag by how much rarer it
is inside main texts.  The weights are learned from pages that mark their main text
themselves.  One pass over a page finds the contiguous region of the greatest sum.  Elements
that hold no main text, such as menus, forms and reader comments, are left out of the
region wherever they stand; one that holds the article or most of the words is a wrapper
and stays, whatever its name.
"""

import html
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that weights are learned from.
TRAINING_PAGES = 5_000

#: Comments, elements whose content is no text, and tags with quoted attributes; any of them may be cut off by the page's end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|head|title|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[/!?]?[a-zA-Z](?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\"'>])*+>?",
    re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(r"</?([a-zA-Z][\w-]*)")
_ROLES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that are never part of the main text, save a form around most of the page.
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
#: Words in class, id and role that mark such elements, unless the name says what a wrapper has or lacks, as in "with-sidebar".
_ASIDE_ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|signup"
    r"|sidebar|menu|nav\w*|breadcrumbs?|header|masthead|footer|share|sharing|social|related|recommend\w*|widget|complementary"
    r"|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
_COMMENT_ROLES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond)(?:$|[\s_-])", re.IGNORECASE)
_WRAPPER_ROLES = re.compile(r"\S*(?:\b|_)(?:with|without|has|no)[_-]\S*|comments?-(?:open|closed)|(?:article|entry|post|content|story|page)[_-]+header", re.IGNORECASE)
#: A marked element with more than this share of the page's words is taken for a wrapper and judged by what it holds.
#: Readers often write more than the author did, so comments need a greater share.
WRAPPER_SHARE, COMMENTS_SHARE = 0.5, 0.9
#: Elements that mark the main text.
MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements inside a line of text; all others end a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_EMPTY = {"br", "hr", "img", "input", "link", "meta", "wbr", "source", "area", "base", "col", "embed", "track"}

WORD, ANY_TAG, LEFT_OUT = "word", "tag", "aside"
_IN_TEXT = {
    *_INLINE, "p", "br", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre",
    "table", "thead", "tbody", "tr", "td", "th", "caption", "figure", "figcaption", "img", "picture", "hr",
    "header", "hgroup",  # those of an article; a site's own are left out
}
#: Weights of kinds that no labelled page has, in words: tags of running text, elements left out, and all other tags.
DEFAULT_WEIGHTS = {WORD: 1.0, ANY_TAG: -3.0, LEFT_OUT: -1.0} | {slash + tag: -0.1 for tag in _IN_TEXT for slash in ("", "/")}


def parts(page: str) -> Iterator[tuple[str, str, bool]]:
    """(tag or "", text, whether it can be main text) of a page in order; an element left out gives its tag once."""
    pieces = _pieces(page)
    last = _element_ends([tag for tag, _ in pieces])
    words = [0, *accumulate(0 if tag else len(text.split()) for tag, text in pieces)]
    held = lambda i: words[last[i] + 1] - words[i]
    articles = [i for i in last if pieces[i][0] in MAIN and not _roles(pieces[i][1], _COMMENT_ROLES)]
    article = max(articles, key=held, default=-1)
    main_until = left_until = -1
    for i, (tag, text) in enumerate(pieces):
        if i <= left_until:
            if not tag:
                yield "", text, False
            continue
        if i in last and tag not in ("html", "body") and not i <= article <= last[i]:
            comments = _roles(text, _COMMENT_ROLES)
            aside = tag in ASIDE or (tag == "header" and i > main_until) or (tag not in MAIN | _HEADINGS and _roles(text, _ASIDE_ROLES))
            never = tag in ASIDE and tag != "form"
            if never or ((comments or aside) and held(i) <= words[-1] * (COMMENTS_SHARE if comments else WRAPPER_SHARE)):
                left_until = last[i]
                yield LEFT_OUT, "", False
                continue
        if i in last and tag in MAIN:
            main_until = max(main_until, last[i])
        yield tag, "" if tag else text, True


def _pieces(page: str) -> list[tuple[str, str]]:
    """("", text) and (tag, its markup) of a page in order, without comments, scripts and the like."""
    pieces, at = [], 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            pieces.append(("", page[at : match.start()]))
        at = match.end()
        name = _NAME.match(match[0])
        if name and not match[1]:
            pieces.append((("/" if match[0][1] == "/" else "") + name[1].lower(), match[0]))
    if at < len(page):
        pieces.append(("", page[at:]))
    return pieces


def _element_ends(tags: list[str]) -> dict[int, int]:
    """Where the element that each opening tag begins ends; one that is never closed ends before the next main text."""
    last, opened = {}, defaultdict(list)
    for i, tag in enumerate(tags):
        if tag.startswith("/"):
            if opened[tag[1:]]:
                last[opened[tag[1:]].pop()] = i
        elif tag and tag not in _EMPTY:
            if tag == "p" and opened["p"]:  # a paragraph ends where the next one begins
                last[opened["p"].pop()] = i - 1
            opened[tag].append(i)
    mains = [i for i, tag in enumerate(tags) if tag in MAIN] + [len(tags)]
    return last | {i: mains[bisect_right(mains, i)] - 1 for places in opened.values() for i in places}


def _roles(tag: str, pattern: re.Pattern) -> bool:
    """Whether a class, id or role of the tag has a word of the pattern."""
    return any(pattern.search(_WRAPPER_ROLES.sub(" ", a or b or c)) for a, b, c in _ROLES.findall(tag))


def count_labelled(page: str) -> tuple[Counter, Counter]:
    """Words and tags inside and outside the main text of a page that marks it, else nothing."""
    inside, outside, depth, marked = Counter(), Counter(), 0, False
    for tag, text, free in parts(page):
        if tag.lstrip("/") in MAIN:
            marked = True
            depth = max(0, depth + (-1 if tag[0] == "/" else 1))
            outside[tag] += 1
        else:
            (inside if depth and (free or tag) else outside)[tag or WORD] += 1 if tag else len(text.split())
    return (inside, outside) if marked else (Counter(), Counter())


def learn_weights(pages: DataFrame, most_pages: int = TRAINING_PAGES, html_col: str = "html") -> dict[str, float]:
    """Scores of a word and of each kind of tag, from at most about ``most_pages`` pages with an article or main element.

    A tag never scores above zero nor a word below a tenth.  Without such pages the default weights hold.
    """
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, most_pages / max(marked.count(), 1))
    sample = marked.where(F.pmod(F.xxhash64("html", F.monotonically_increasing_id()), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column("html"):
                a, b = count_labelled(page.as_py())
                inside.update(a)
                outside.update(b)
        kinds = sorted(inside.keys() | outside.keys())
        columns = [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))]
        yield pa.RecordBatch.from_arrays(columns, ["kind", "inside", "outside"])

    totals = sample.mapInArrow(count, "kind string, inside long, outside long").groupBy("kind").agg(F.sum("inside"), F.sum("outside"))
    rows = [tuple(r) for r in totals.collect()]  # kinds of tag in the sample
    if not any(a for _, a, _ in rows):
        return dict(DEFAULT_WEIGHTS)
    all_in, all_out = sum(a for _, a, _ in rows) + 1, sum(b for _, _, b in rows) + 1
    weigh = lambda a, b: math.log((a + 0.5) / all_in) - math.log((b + 0.5) / all_out)
    word = max(0.1, next((weigh(a, b) for k, a, b in rows if k == WORD), 0.1))
    learned = {k: min(0.0, weigh(a, b)) for k, a, b in rows if k not in (WORD, LEFT_OUT)}
    return {k: w * word for k, w in DEFAULT_WEIGHTS.items()} | learned


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best region: blocks in page order, one space between words, character references decoded."""
    pieces = list(parts(page))
    best, best_range, total, first = 0.0, (0, 0), 0.0, 0
    for i, (tag, text, free) in enumerate(pieces):
        if total <= 0:
            total, first = 0.0, i
        if tag:
            total += weights.get(tag, weights[ANY_TAG])
        elif free:
            total += weights[WORD] * len(text.split())
        if total > best:
            best, best_range = total, (first, i + 1)
    texts = []
    for tag, text, free in pieces[slice(*best_range)]:
        if tag:
            if tag.lstrip("/") not in _INLINE:
                texts.append("\n")
        elif free:
            texts.append(text)
    return " ".join(html.unescape("".join(texts)).split())


def extract(pages: DataFrame, weights: dict[str, float], html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text``, the main text of the whole page; it replaces a column of that name.

    Null and empty pages and pages without words give an empty text; of equally good regions the first
    counts.  Every row is worked on by itself, so repeated rows agree, and other columns stay.
    """

    @F.pandas_udf("string")
    def run(column):
        return column.map(lambda page: main_text(page or "", weights))

    return pages.withColumn("text", run(F.coalesce(html_col, F.lit(""))))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extracts the main text of all pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract(pages, learn_weights(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
