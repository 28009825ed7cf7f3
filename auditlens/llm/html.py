"""Main text of web pages, found by what hosts repeat.

Every run of RUN words on a page is hashed together with its host.  Runs found on
two or more pages of the host are repeated, and a block mostly covered by them is
boilerplate.  Markup decides instead where it is explicit: a passage that articles
share is still content, and a menu, advert or footer is none, even on a host's only
page.  Pages whose blocks are all marked need no runs for themselves, but count where
another page of their host does.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.urls import host_of
from auditlens.sources.catalog import small_dimension

RUN = 8  # words of a repeated run

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that start a new block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = {"article", "main"}
CHROME = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
# Names in class, id or role of what surrounds or follows an article.  They may be joined
# to the names of plain containers ("comment-list"); other names say nothing ("related-work").
CHROME_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer menu nav navbar navigation newsletter "
    "notice notices popup promo related share sharing sidebar social sponsored subscribe toolbar".split()
)
CONTAINERS = set("area bar block box container content form inner item items list links outer panel section slot thread unit widget wrap wrapper".split())


def _is_chrome(tag: str, attributes: str, inside_content: bool) -> bool:
    if tag in CHROME or tag == "header" and not inside_content:
        return True
    named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    for name in named.lower().split():
        parts = set(re.split("[-_]+", name)) - CONTAINERS
        if parts and parts <= CHROME_NAMES:
            return True
    return False


def blocks_of(html: str) -> list[tuple[str, int]]:
    """Text blocks in page order with their role: 1 in an article, -1 in page furniture, 0 unsaid."""
    out: list[tuple[str, int]] = []
    stack: list[tuple[str, int]] = []  # open block elements and the role inside them
    parts: list[str] = []
    role, at = 0, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append((text, role))
        parts.clear()

    for m in MARKUP.finditer(html):
        parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS and tag not in CHROME:
            continue
        close_block()
        if m[2]:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
                role = stack[-1][1] if stack else 0
        elif tag not in EMPTY:
            if tag == "p" and stack and stack[-1][0] == "p":
                stack.pop()
                role = stack[-1][1] if stack else 0
            if role >= 0:
                role = -1 if _is_chrome(tag, m[4], role > 0) else 1 if tag in CONTENT else role
            stack.append((tag, role))
    parts.append(html[at:])
    close_block()
    return out


def runs_of(host: str, blocks: list[tuple[str, int]]) -> np.ndarray:
    """A hash for each run of RUN words on the page, in order; runs may reach over blocks."""
    words = [w for text, _ in blocks for w in text.split()]
    hashes = (blake2b(" ".join([host, *words[i : i + RUN]]).encode("utf-8", "surrogatepass"), digest_size=8).digest() for i in range(len(words) - RUN + 1))
    return np.frombuffer(b"".join(hashes), np.int64)


def main_text(host: str, blocks: list[tuple[str, int]], repeated: list[int]) -> str:
    """The blocks that markup or, where it says nothing, the host's ``repeated`` runs leave."""
    sizes = np.array([len(text.split()) for text, _ in blocks], np.int64)
    covered = np.zeros(int(sizes.sum()), bool)
    if repeated:
        hits = np.flatnonzero(np.isin(runs_of(host, blocks), repeated))
        for k in range(RUN):
            covered[hits + k] = True
    inside = [int(part.sum()) for part in np.split(covered, np.cumsum(sizes)[:-1])] if blocks else []
    return "\n".join(text for (text, role), n, size in zip(blocks, inside, sizes, strict=True) if role > 0 or role == 0 and 2 * n <= size)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Extract every page's main text: key, ``url``, ``text`` and ``n_chars``.

    Blocks are joined by newlines, white space inside a block is one space.  Null and
    empty pages have empty texts.  Runs are compared over all pages of a host, however
    the table is partitioned; copies of a row count as one page.  Pages that markup
    decides are read again only if their host has a page that it leaves open.
    """

    @F.arrow_udf("struct<text string, runs array<bigint>>")
    def by_markup(hosts: pa.Array, pages: pa.Array) -> pa.Array:
        """The text, or the distinct runs of a page with a block whose role markup leaves unsaid."""
        texts, runs = [], []
        for host, html in zip(hosts.to_pylist(), pages.to_pylist(), strict=True):
            blocks = blocks_of(html or "")
            unsaid = any(role == 0 for _, role in blocks)
            texts.append(None if unsaid else main_text(host, blocks, []))
            runs.append(np.unique(runs_of(host, blocks)).tolist() if unsaid else [])
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(runs, pa.list_(pa.int64()))], ["text", "runs"])

    @F.arrow_udf("array<bigint>")
    def marked_runs(hosts: pa.Array, pages: pa.Array) -> pa.Array:
        """The distinct runs of a page that markup decides; none of others, whose runs are known."""
        found = ((host, blocks_of(html or "")) for host, html in zip(hosts.to_pylist(), pages.to_pylist(), strict=True))
        return pa.array([np.unique(runs_of(host, b)).tolist() if all(role for _, role in b) else [] for host, b in found], pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def main_texts(hosts: pa.Array, pages: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = zip(hosts.to_pylist(), pages.to_pylist(), repeated.to_pylist(), strict=True)
        return pa.array([main_text(host, blocks_of(html or ""), runs or []) for host, html, runs in rows], pa.string())

    rows = pages.select(F.col(key), F.col(url).alias("url"), host_of(F.col(url)).alias("_host"), F.col(html).alias("_html"))
    rows = rows.withColumn("_page", F.xxhash64(key, "url", "_html"))
    read = rows.withColumn("_said", by_markup("_host", "_html")).select(key, "url", "_host", "_page", "_said.*", F.when(F.col("_said.text").isNull(), F.col("_html")).alias("_html")).checkpoint()
    unsaid = read.where("text is null")
    runs = unsaid.select("_page", F.explode("runs").alias("run"))
    open_hosts = small_dimension(unsaid.select("_host").distinct())
    marked = rows.join(open_hosts, "_host", "left_semi").select("_page", F.explode(marked_runs("_host", "_html")).alias("run"))
    shared = runs.union(marked).groupBy("run").agg(F.min("_page").alias("first"), F.max("_page").alias("last")).where("first < last").select("run")
    repeated = runs.join(shared, "run").groupBy("_page").agg(F.collect_set("run").alias("_runs"))
    texts = unsaid.join(repeated, "_page", "left").select(key, "url", main_texts("_host", "_html", "_runs").alias("text"))
    texts = read.where("text is not null").select(key, "url", "text").union(texts)
    return texts.select(key, "url", "text", F.length("text").cast("long").alias("n_chars"))
