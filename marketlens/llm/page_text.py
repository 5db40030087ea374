"""Main text of web pages.

A page is cut into blocks of text, and each block gets a zone from the markup around it: inside an article
element, in open text, or beside the text (menus, notices, adverts and the like, known by their elements,
roles and class names). What no name gives away is found by repetition: the token streams of a host's pages
are compared suffix by suffix, and a run of `RUN` tokens is boilerplate if pages that are otherwise unlike
share it in their open text. Versions of one article share most of their runs, so they don't take text from
each other. Open blocks that such runs cover go. Text in an article element stays even if it repeats:
adverts quote headlines, and articles quote each other.

Of the article and what is left of the open text, the longer one is the main text; an article wins unless
it has less than 1/`TEASER` of the open words.

A suffix array would put equal beginnings next to each other; here they are brought together by grouping
on the first `RUN` tokens, which finds the same repetitions and spreads a large host over all tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import WordHasher, ngram_hashes
from marketlens.session import new_run_id, output_root

RUN = 8
TEASER = 4
#: Pages are unlike if their 64-bit sketches differ in more bits than this: about half of their runs or fewer are common.
LIKE_BITS = 16
#: Each boilerplate run meets the pages of its host in this many groups, so that no run of a large host is one group.
SPREAD = 16
#: Zones. FRAME is a part of the page layout; an article inside it (FRAMED) counts if the page has no other.
ARTICLE, OPEN, AROUND, FRAME, FRAMED = range(5)
#: Elements without an end tag, without readable text, around the article, and inside a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style noscript template head title iframe object svg canvas math".split())
CHROME = set("nav footer header aside button select textarea dialog menu".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Words in class names, ids and roles: of text beside the article, even if it is an article element itself.
BESIDE_NAMES = set("ad ads advert adverts advertisement sponsored sponsor promo comment comments disqus replies related recommended".split())
#: Of parts of the layout.
FRAME_NAMES = set("""banner cookie cookies consent gdpr notice alert popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs
header masthead footer contentinfo complementary search share sharing social newsletter subscribe signup login pagination pager widget
toolbar""".split())
#: Words that make a name speak of a page's state (`with-sidebar`), and of an article's own header (`entry-header`).
STATE_NAMES = set("with without has no".split())
OWN_NAMES = set("article post entry story".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=10_000)
def _named_zone(name: str) -> int:
    """Zone that one class name, id or role stands for; OPEN if it says nothing."""
    words = {word.lower() for word in _NAME.findall(name)}
    if words & STATE_NAMES:
        return OPEN
    if words & BESIDE_NAMES:
        return AROUND
    if words & OWN_NAMES:
        words.discard("header")
    return FRAME if words & FRAME_NAMES else OPEN


class _Blocks(HTMLParser):
    """Collects (zone, text) blocks; text inside one block has single spaces."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int | None]] = [("", OPEN)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.open[-1][1], text))

    def _zone(self, tag: str, attrs: list[tuple[str, str | None]]) -> int | None:
        zone = self.open[-1][1]
        if zone is None or tag in UNREAD:
            return None
        inside = zone in (ARTICLE, FRAMED)
        if zone == AROUND or tag in CHROME and not (tag == "header" and inside):
            return AROUND
        names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value).split()
        named = {_named_zone(name) for name in names} if tag not in ("html", "body") else set()
        if AROUND in named:
            return AROUND
        if tag in ("article", "main"):
            return FRAMED if zone in (FRAME, FRAMED) else ARTICLE
        if tag == "form" or FRAME in named:
            return AROUND if inside else FRAME
        return zone

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in INLINE and self._zone(tag, attrs) == self.open[-1][1]:
            self.text.append(" " if tag == "br" else "")
            return
        self._end_block()
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append((tag, self._zone(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.places[tag]:
            return
        at = self.places[tag][-1]
        if tag in ("p", "li", "div") and any(self.places[outer] and self.places[outer][-1] > at for outer in ("article", "main", "table")):
            return
        self._end_block()
        while len(self.open) > at:
            self.places[self.open.pop()[0]].pop()

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None:
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """(zone, text) of every block in page order; the zone is ARTICLE, OPEN or AROUND."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    framed = AROUND if any(zone == ARTICLE for zone, _ in parser.blocks) else ARTICLE
    return [({FRAME: AROUND, FRAMED: framed}.get(zone, zone), text) for zone, text in parser.blocks]


def runs(texts: list[str], hasher: WordHasher) -> np.ndarray:
    """Hash of the RUN tokens that begin at each position; a shorter stream is one run."""
    words, _ = hasher([" ".join(texts)])
    return ngram_hashes(words, min(RUN, max(1, len(words)))).view(np.int64)


def sketch(found: np.ndarray) -> int:
    """64 bits, each the majority of that bit over all runs: the more runs two pages share, the fewer bits differ."""
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(found), 1 << 14):
        ones += np.unpackbits(found[start : start + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(found)).view(np.int64)[0])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    kinds = {"article": pa.list_(pa.string()), "open": pa.list_(pa.string()), "sketch": pa.int64(), "runs": pa.list_(pa.int64())}
    for batch in batches:
        columns = {name: [] for name in kinds}
        for html in batch.column("html").to_pylist():
            blocks = page_blocks(html)
            for zone, name in ((ARTICLE, "article"), (OPEN, "open")):
                columns[name].append([text for at, text in blocks if at == zone])
            columns["sketch"].append(sketch(np.unique(runs([text for _, text in blocks], hasher))))
            columns["runs"].append(np.unique(runs(columns["open"][-1], hasher)))
        kept = [name for name in batch.schema.names if name != "html"]
        yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + [pa.array(columns[k], kinds[k]) for k in kinds], [*kept, *kinds])


def unique_blocks(blocks: list[str], boilerplate: list[int] | None, hasher: WordHasher) -> tuple[list[str], int]:
    """The blocks that hold a token which no boilerplate run covers, and the number of such tokens."""
    _, at = hasher(blocks)
    begin = np.flatnonzero(np.isin(runs(blocks, hasher), boilerplate or []))
    change = np.zeros(at[-1] + RUN + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + RUN, -1)
    free = np.cumsum(change)[: at[-1]] == 0
    return [text for text, a, b in zip(blocks, at, at[1:]) if free[a:b].any()], int(free.sum())


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        texts = []
        for article, plain, boilerplate in zip(*(batch.column(name).to_pylist() for name in ("article", "open", "boilerplate"))):
            left, words = unique_blocks(plain, boilerplate, hasher) if plain else ([], 0)
            texts.append("\n".join(article if article and sum(len(text.split()) for text in article) * TEASER >= words else left))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def boilerplate_runs(found: DataFrame) -> DataFrame:
    """host and run of all boilerplate, from the host, sketch and run of every page."""
    differing = F.bit_count(F.bit_and("sketch").bitwiseXOR(F.bit_or("sketch")))
    return found.groupBy("host", "run").agg(differing.alias("differing")).filter(F.col("differing") > LIKE_BITS).select("host", "run")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, the url, `text` (main text, blocks joined by line ends) and `n_chars` of every row.

    A null or empty page has an empty text. Pages without a url form one host of their own. Equal pages
    keep their text, however often they repeat. Very long and deeply nested pages are read whole, in time
    that grows with their length. Rows with null or repeated ids are answered one by one. Other columns are
    not read. An empty table gives an empty result.
    """
    spark = pages.sparkSession
    kinds = {name: pages.schema[name].dataType.simpleString() for name in (id_col, url_col)}
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))
    folder = f"{output_root(spark, 'page_text')}/{new_run_id()}"
    (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.xxhash64(host).alias("host"), F.col(html_col).alias("html"))
     .mapInArrow(_parse, f"id {kinds[id_col]}, url {kinds[url_col]}, host long, article array<string>, open array<string>, sketch long, runs array<long>")
     .write.parquet(folder))
    parsed = spark.read.parquet(folder)

    found = parsed.select("host", "sketch", F.explode("runs").alias("run"))
    spread = boilerplate_runs(found).select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("group"))
    boilerplate = (found.withColumn("group", F.pmod("sketch", F.lit(SPREAD))).join(spread, ["host", "run", "group"])
                   .groupBy("host", "sketch").agg(F.collect_set("run").alias("boilerplate")))
    unclear = parsed.filter(F.size("open") > 0).join(boilerplate, ["host", "sketch"], "left")
    clear = parsed.filter(F.size("open") == 0).withColumn("boilerplate", F.lit(None).cast("array<long>"))
    texts = (unclear.unionByName(clear).select("id", "url", "article", "open", "boilerplate")
             .mapInArrow(_choose, f"id {kinds[id_col]}, url {kinds[url_col]}, text string"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every row of `pages`."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
