"""Stored timeline pages: parsing tweet cards and author hover cards.

Spark's ``xpath`` needs well-formed XML and rejects real pages (an unclosed
``<br>`` is enough), so pages are parsed with the standard library's tolerant
``html.parser`` inside ``mapInArrow``: each task parses its own pages one by one
and emits one row per card (or per hover card), and everything after
the parse is ordinary DataFrame work. One page is parsed in one call, so the
cost grows linearly with the pages and spreads over all tasks.

Card fields follow what a reader sees on the page:

* identity: name (first span of "User-Name"), handle (first span with '@'),
  time (``datetime`` of the first ``time``), verified badge, avatar URL;
* content: text of the direct span and link children of the first
  "tweetText" block (a quoted tweet's second block and emoji add nothing);
* engagement: first span of "reply", "retweet", "like" and of the first
  ``/analytics`` link, as displayed, '0' when absent or empty;
* entities: hashtag links, mentions and emoji of the first text block;
* permalink: first ``/status/`` link, absolute, and the tweet id after its last '/'.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.session import checkpoint_root

# The parser ships to executors by value, so Python workers need only the
# standard library and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"})

STR_ARRAY = T.ArrayType(T.StringType())

CARD_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("has_time", T.BooleanType()),
    T.StructField("text_blocks", T.IntegerType()),
    T.StructField("user", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("profile_img", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("reply_cnt", T.StringType()),
    T.StructField("retweet_cnt", T.StringType()),
    T.StructField("like_cnt", T.StringType()),
    T.StructField("analytics_cnt", T.StringType()),
    T.StructField("tags", STR_ARRAY),
    T.StructField("mentions", STR_ARRAY),
    T.StructField("emojis", STR_ARRAY),
    T.StructField("tweet_link", T.StringType()),
    T.StructField("tweet_id", T.StringType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("handle", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("following_cnt", T.StringType()),
    T.StructField("followers_cnt", T.StringType()),
])


class Node:
    """An element of a parsed page: tag, attributes and children (nodes or text)."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def testid(self) -> str | None:
        return self.attrs.get("data-testid")

    def elements(self) -> Iterator["Node"]:
        """Descendant elements in document order (not the node itself)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def text(self) -> str:
        """All descendant text in document order."""
        parts = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def first(self, pred) -> "Node | None":
        return next((e for e in self.elements() if pred(e)), None)


class _TreeBuilder(HTMLParser):
    """Builds a tolerant element tree: void tags never take children, and an end
    tag closes the nearest open element of its name (unmatched ones are ignored)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def escape_emoji(text: str) -> str:
    """Printable ASCII unchanged; other characters as \\uXXXX or \\UXXXXXXXX (lower-case hex)."""
    out = []
    for ch in text:
        code = ord(ch)
        if 0x20 <= code <= 0x7E:
            out.append(ch)
        elif code <= 0xFFFF:
            out.append(f"\\u{code:04x}")
        else:
            out.append(f"\\U{code:08x}")
    return "".join(out)


def _first_span_text(node: Node | None) -> str | None:
    if node is None:
        return None
    span = node.first(lambda e: e.tag == "span")
    return None if span is None else span.text()


def _count(node: Node | None) -> str:
    value = _first_span_text(node)
    return value if value else "0"


def _href(e: Node) -> str:
    return e.attrs.get("href") or ""


def page_cards(root: Node) -> list[Node]:
    """Article elements marked as tweets, without a ``disabled`` attribute, in order."""
    return [e for e in root.elements()
            if e.tag == "article" and e.testid() == "tweet" and "disabled" not in e.attrs]


def card_fields(card: Node, page_url: str) -> dict:
    """All parsed fields of one card."""
    elements = list(card.elements())
    name_box = next((e for e in elements if e.testid() == "User-Name"), None)
    handle = next((e for e in elements if e.tag == "span" and "@" in e.text()), None)
    time = next((e for e in elements if e.tag == "time"), None)
    avatar = next((e for e in elements if e.testid() == "Tweet-User-Avatar"), None)
    avatar_img = None if avatar is None else avatar.first(lambda e: e.tag == "img")
    blocks = [e for e in elements if e.testid() == "tweetText"]
    body = blocks[0] if blocks else None
    links = [e for e in elements if e.tag == "a"]
    status = next((e for e in links if "/status/" in _href(e)), None)
    if body is None:
        content, mentions, emojis = "", [], []
    else:
        direct = [c for c in body.children if isinstance(c, Node)]
        content = "".join(c.text() for c in direct if c.tag in ("span", "a"))
        mentions = [e.text() for e in body.elements() if e.tag == "a" and "@" in e.text()]
        emojis = [escape_emoji(c.attrs.get("alt") or "") for c in direct
                  if c.tag == "img" and "emoji" in (c.attrs.get("src") or "")]
    if status is None:
        link, tweet_id = "", ""
    else:
        href = _href(status)
        parts = urlsplit(page_url or "")
        origin = f"{parts.scheme}://{parts.netloc}/" if parts.scheme and parts.netloc else ""
        link = urljoin(origin, href) if origin else href
        tweet_id = href.rsplit("/", 1)[-1]
    return {
        "has_time": time is not None,
        "text_blocks": len(blocks),
        "user": _first_span_text(name_box),
        "handle": None if handle is None else handle.text(),
        "date_time": None if time is None else time.attrs.get("datetime"),
        "verified": any(e.tag == "svg" and e.testid() == "icon-verified" for e in elements),
        "profile_img": "" if avatar_img is None else (avatar_img.attrs.get("src") or ""),
        "content": content,
        "reply_cnt": _count(next((e for e in elements if e.testid() == "reply"), None)),
        "retweet_cnt": _count(next((e for e in elements if e.testid() == "retweet"), None)),
        "like_cnt": _count(next((e for e in elements if e.testid() == "like"), None)),
        "analytics_cnt": _count(next((e for e in links if "/analytics" in _href(e)), None)),
        "tags": [e.text() for e in links if "src=hashtag_click" in _href(e)],
        "mentions": mentions,
        "emojis": emojis,
        "tweet_link": link,
        "tweet_id": tweet_id,
    }


def profile_fields(hover: Node) -> dict:
    """Handle, user id and follow counts of one author hover card."""
    links = [e for e in hover.elements() if e.tag == "a"]
    following = next((e for e in links if _href(e).endswith("/following")), None)
    followers = next((e for e in links if _href(e).endswith("/verified_followers")), None)
    button = hover.first(lambda e: (e.testid() or "").endswith(("-follow", "-unfollow")))
    handle = None
    if following is not None:
        segments = [s for s in urlsplit(_href(following)).path.split("/") if s]
        handle = "@" + segments[0] if segments else None
    return {
        "handle": handle,
        "user_id": None if button is None else button.testid().split("-", 1)[0],
        "following_cnt": _count(following),
        "followers_cnt": _count(followers),
    }


ITEM_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType())] + list(CARD_SCHEMA.fields)
    + [f for f in PROFILE_SCHEMA.fields if f.name not in CARD_SCHEMA.fieldNames()])

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
# Parsed rows leave a task in batches of about this size.
BATCH_ROWS = 256


def _cards(root: Node, page_url: str) -> Iterator[dict]:
    for pos, card in enumerate(page_cards(root), start=1):
        yield card_fields(card, page_url) | {"kind": "card", "position": pos}


def _profiles(root: Node, page_url: str) -> Iterator[dict]:
    hovers = [e for e in root.elements() if e.testid() == "hoverCardParent"]
    for pos, hover in enumerate(hovers, start=1):
        yield profile_fields(hover) | {"kind": "profile", "position": pos}


def _items(root: Node, page_url: str) -> Iterator[dict]:
    yield from _cards(root, page_url)
    yield from _profiles(root, page_url)


def _row_batches(batches: Iterator[pa.RecordBatch], found: Callable[[Node, str], Iterator[dict]],
                 schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows ``found`` on every page, in small batches.

    Only one page at a time is turned into text and a tree, and rows leave as soon
    as there are enough, so memory doesn't grow with the number of pages in a batch.
    """
    rows = []
    for batch in batches:
        for i in range(batch.num_rows):
            page = batch.slice(i, 1).to_pylist()[0]
            for row in found(parse_html(page["html"]), page["url"]):
                rows.append(row | {"page_id": page["page_id"], "fetched_at": page["fetched_at"]})
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _parse(pages: DataFrame, found: Callable[[Node, str], Iterator[dict]], schema: T.StructType) -> DataFrame:
    arrow = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schema])
    # Times pass through Python as microseconds, whatever the session's time zone.
    fetched_at = F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("fetched_at")
    return pages.select("page_id", "url", fetched_at, "html") \
        .mapInArrow(lambda batches: _row_batches(batches, found, arrow), schema)


def parse_page_items(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cards and hover cards of every page from a single parse.

    The parsed rows are checkpointed, so the two results share one parse and
    a lost executor re-reads them instead of parsing its pages again.
    """
    items = _parse(pages, _items, ITEM_SCHEMA)
    checkpoint_root(pages.sparkSession)
    items = items.checkpoint(eager=True)
    cards = items.where(F.col("kind") == "card").select(*CARD_SCHEMA.fieldNames())
    profiles = items.where(F.col("kind") == "profile").select(*PROFILE_SCHEMA.fieldNames())
    return cards, profiles


def parse_cards(pages: DataFrame) -> DataFrame:
    """One row per tweet card of every page (``page_id, url, fetched_at, html``)."""
    return _parse(pages, _cards, CARD_SCHEMA)


def parse_profiles(pages: DataFrame) -> DataFrame:
    """One row per author hover card of every page."""
    return _parse(pages.withColumn("url", F.lit("")), _profiles, PROFILE_SCHEMA)
