"""Card parsing on a hand-written page, and card operators against brute force."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pytest
from pyspark.sql import functions as F

from brandpulse.operators import cards as card_ops
from brandpulse.sources.pages import escape_emoji, parse_cards, parse_page_items, parse_profiles

# A made-up timeline page: one full card, an ad, a disabled card, a card without
# a handle, a repeated id, a quoted tweet, and an author hover card.
CARD = """
<article data-testid="tweet">
  <div data-testid="Tweet-User-Avatar"><img src="https://example.com/a.png"></div>
  <div data-testid="User-Name"><span>Sam</span><svg data-testid="icon-verified"></svg><span>@sam</span></div>
  <a href="https://example.com/sam/status/42"><time datetime="2024-01-02T03:04:05.000Z">Jan 2</time></a>
  <div data-testid="tweetText"><span>Nice </span><a href="/hashtag/x?src=hashtag_click">#x</a><span> by </span><a href="/bob">@bob</a><img src="/emoji/1.svg" alt="\U0001F600"></div>
  <div data-testid="reply"><span></span></div>
  <div data-testid="like"><span>1.2K</span></div>
  <a href="/sam/status/42/analytics"><span>90</span></a>
</article>
<div data-testid="hoverCardParent">
  <div data-testid="7-follow"></div>
  <a href="/sam/following"><span>12</span></a><a href="/sam/verified_followers"><span>34</span></a>
</div>
"""
AD = ('<article data-testid="tweet"><div data-testid="User-Name"><span>Shop</span><span>@shop</span></div>'
      '<div data-testid="tweetText"><span>buy &amp; save</span></div></article>')
DISABLED = '<article data-testid="tweet" disabled><span>@gone</span></article>'
NO_HANDLE = ('<article data-testid="tweet"><div data-testid="User-Name"><span>Anon</span></div>'
             '<a href="/x/status/7"><time datetime="2024-01-03T00:00:00Z">x</time></a><br></article>')
QUOTED = ('<article data-testid="tweet"><div data-testid="User-Name"><span>Kim</span><span>@kim</span></div>'
          '<a href="/kim/status/9"><time datetime="2024-01-04T00:00:00Z">x</time></a>'
          '<div data-testid="tweetText"><span>mine</span></div>'
          '<div data-testid="tweetText"><span>quoted @other</span></div></article>')
PAGE = f"<html><body><main>{CARD}{AD}{DISABLED}{NO_HANDLE}<br>{QUOTED}</main></body></html>"
URL = "https://example.com/search?q=x"
F1 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
F2 = dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(1, URL, F1, PAGE), (2, URL, F2, CARD), (3, URL, F2, "<p>no cards<br>")],
                                 "page_id long, url string, fetched_at timestamp, html string")


@pytest.fixture(scope="module")
def cards(pages):
    return {(r.page_id, r.position): r for r in parse_cards(pages).collect()}


def test_full_card(cards):
    c = cards[(1, 1)]
    assert (c.user, c.handle, c.date_time, c.verified, c.profile_img) == (
        "Sam", "@sam", "2024-01-02T03:04:05.000Z", True, "https://example.com/a.png")
    assert c.content == "Nice #x by @bob"
    assert (c.reply_cnt, c.retweet_cnt, c.like_cnt, c.analytics_cnt) == ("0", "0", "1.2K", "90")
    assert (c.tags, c.mentions, c.emojis) == (["#x"], ["@bob"], ["\\U0001f600"])
    assert (c.tweet_link, c.tweet_id) == ("https://example.com/sam/status/42", "42")


def test_variants(cards):
    assert sorted(k for k in cards if k[0] == 1) == [(1, 1), (1, 2), (1, 3), (1, 4)]
    ad, no_handle, quoted = cards[(1, 2)], cards[(1, 3)], cards[(1, 4)]
    assert (ad.has_time, ad.content, ad.tweet_id) == (False, "buy & save", "")
    assert (no_handle.handle, no_handle.tweet_id) == (None, "7")
    assert (quoted.text_blocks, quoted.content, quoted.mentions) == (2, "mine", [])
    assert not any(k[0] == 3 for k in cards)


def test_validity_and_first_sighting(spark, pages):
    parsed = parse_cards(pages)
    reasons = {(r.page_id, r.position): r.reason for r in card_ops.validity(parsed).collect()}
    assert reasons[(1, 2)] == "no_time" and reasons[(1, 3)] == "no_handle" and reasons[(1, 1)] is None
    tweets = card_ops.collect_tweets(parsed).collect()
    assert sorted((r.page_id, r.position, r.tweet_id) for r in tweets) == [(1, 1, "42"), (1, 4, "9")]
    first = {r.tweet_id: (r.page_id, r.sightings) for r in card_ops.first_sightings(parsed).collect()}
    assert first["42"] == (1, 2)


def test_profiles(pages):
    got = sorted(tuple(r)[2:] for r in parse_profiles(pages).collect())
    assert got == [(1, "@sam", "7", "12", "34"), (1, "@sam", "7", "12", "34")]


def test_memory_of_a_batch_does_not_grow_with_its_pages(spark):
    class Pages:
        """Runs the parser on one Arrow batch of ``n`` pages here, where its memory can be traced."""

        def __init__(self, n):
            rows = spark.range(n).select(F.col("id").alias("page_id"), F.lit(URL).alias("url"), F.lit(F1).alias("fetched_at"),
                                         F.lit(PAGE).alias("html"))
            self.rows, self.cards, self.peak = rows, 0, 0

        def select(self, *columns):
            self.rows = self.rows.select(*columns)
            return self

        def mapInArrow(self, parse, schema):
            batch = self.rows.toArrow().combine_chunks().to_batches()[0]
            tracemalloc.start()
            for out in parse(iter([batch])):
                self.cards += out.num_rows
            self.peak = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            return self

    few, many = parse_cards(Pages(300)), parse_cards(Pages(3000))
    assert (few.cards, many.cards) == (1200, 12000)
    assert many.peak < 1.5 * few.peak


def test_pages_keep_ids_and_times(spark):
    # A page without an id must not turn its neighbours' long ids into floating-point numbers.
    big = (1 << 53) + 1
    df = spark.createDataFrame([(big, URL, F1, CARD), (None, None, None, CARD), (big + 2, URL, F2, None)],
                               "page_id long, url string, fetched_at timestamp, html string").coalesce(1)
    for parsed in (parse_cards(df), parse_profiles(df), *parse_page_items(df)):
        got = parsed.select("page_id", F.unix_seconds("fetched_at").alias("at"), "position").collect()
        assert sorted(map(tuple, got), key=str) == [(big, int(F1.timestamp()), 1), (None, None, 1)]


def test_escape_emoji():
    assert escape_emoji("a\U0001F600❤é~") == "a\\U0001f600\\u2764\\u00e9~"


def test_dedup_matches_brute_force(spark, sf001):
    from brandpulse.plans.tweets import _cards
    parsed = _cards(spark, sf001)
    rows = parsed.collect()
    best = {}
    counts = {}
    for r in rows:
        key = r.tweet_id or (r.page_id, r.position)
        counts[key] = counts.get(key, 0) + 1
        cand = (r.fetched_at, r.page_id, r.position)
        if key not in best or cand < best[key]:
            best[key] = cand
    want = sorted((v[1], v[2], counts[k]) for k, v in best.items())
    got = sorted((r.page_id, r.position, r.sightings) for r in card_ops.first_sightings(parsed).collect())
    assert got == want


def test_odd_markup(spark):
    # Made-up markup: entities, upper-case tags, an unclosed span, an emoji image
    # without alt text, a numeric character reference and a nested article.
    page = ('<ARTICLE data-testid="tweet"><div data-testid="User-Name"><span>Ann &amp; Co'
            '<span>@ann</div><a href="/ann/status/5?x=1&amp;y=2"><time datetime="2024-02-01T00:00:00Z">'
            '</time></a><div data-testid="tweetText"><span>caf&eacute; &#128512;</span>'
            '<img src="/emoji/a.svg"><a href="/hashtag/Z?src=hashtag_click">#Z</a></div>'
            '<article data-testid="tweet"><span>@inner</span></article></ARTICLE>')
    df = spark.createDataFrame([(9, "http://h.test/p", F1, page)],
                               "page_id long, url string, fetched_at timestamp, html string")
    cards = {r.position: r for r in parse_cards(df).collect()}
    outer, inner = cards[1], cards[2]
    assert outer.user == "Ann & Co@ann" and outer.handle == "Ann & Co@ann"
    assert outer.content == "café \U0001F600#Z" and outer.emojis == [""] and outer.tags == ["#Z"]
    assert (outer.tweet_link, outer.tweet_id) == ("http://h.test/ann/status/5?x=1&y=2", "5?x=1&y=2")
    assert inner.handle == "@inner" and inner.user is None and not inner.has_time


def test_single_timeline_tabs(spark, sf001):
    from brandpulse.functions.counts import display_count
    from brandpulse.plans.tweets import _tweets
    tweets = _tweets(spark, sf001)
    rows = tweets.withColumn("likes", display_count("like_cnt")).collect()
    latest = [r.tweet_id for r in card_ops.timeline(tweets, "all", "latest", 7).collect()]
    want = sorted(rows, key=lambda r: (-dt.datetime.fromisoformat(r.date_time.replace("Z", "+00:00")).timestamp(),
                                       r.tweet_id))[:7]
    assert latest == [r.tweet_id for r in want]
    top = [r.tweet_id for r in card_ops.timeline(tweets, "hashtag:nimbus", "top", None).collect()]
    tagged = [r for r in rows if any(t.replace("#", "").lower() == "nimbus" for t in r.tags)]
    assert top == [r.tweet_id for r in sorted(tagged, key=lambda r: (-(r.likes or 0), r.tweet_id))]
    with pytest.raises(ValueError):
        card_ops.timeline(tweets, "all", "both", 5)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stored_pages_against_plain_text_search(spark, data_root, data):
    """Recompute simple card fields with regular expressions over each card's HTML."""
    import html as htmllib
    import os
    import re
    from brandpulse.sources.tables import read_table
    base = os.path.join(data_root, data)
    pages = read_table(spark, base, "timeline_pages").collect()
    want = {}
    for p in pages:
        chunks = re.findall(r"<article\b([^>]*)>(.*?)</article>", p.html, flags=re.S)
        pos = 0
        for attrs, body in chunks:
            if "disabled" in attrs or 'data-testid="tweet"' not in attrs:
                continue
            pos += 1
            link = re.search(r'<a href="([^"]*/status/[^"]*)"', body)
            like = re.search(r'data-testid="like"><span>([^<]*)</span>', body)
            want[(p.page_id, pos)] = (
                "<time" in body, body.count('data-testid="tweetText"'),
                htmllib.unescape(link.group(1)).rsplit("/", 1)[-1] if link else "",
                (like.group(1) or "0") if like else "0")
    parsed = parse_cards(read_table(spark, base, "timeline_pages")).collect()
    got = {(r.page_id, r.position): (r.has_time, r.text_blocks, r.tweet_id, r.like_cnt) for r in parsed}
    assert got == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_counts_and_profiles_against_plain_text_search(spark, data_root, data):
    """Reply, repost and view counts and hover cards, recomputed with regular expressions."""
    import os
    import re
    from brandpulse.sources.tables import read_table
    base = os.path.join(data_root, data)
    pages = read_table(spark, base, "timeline_pages").collect()

    def first_span(body, testid):
        m = re.search(rf'data-testid="{testid}"><span>([^<]*)</span>', body)
        return (m.group(1) or "0") if m else "0"

    cards, hovers = {}, {}
    for p in pages:
        pos = 0
        for attrs, body in re.findall(r"<article\b([^>]*)>(.*?)</article>", p.html, flags=re.S):
            if "disabled" in attrs or 'data-testid="tweet"' not in attrs:
                continue
            pos += 1
            views = re.search(r'<a href="[^"]*/analytics[^"]*"><span>([^<]*)</span>', body)
            cards[(p.page_id, pos)] = (first_span(body, "reply"), first_span(body, "retweet"),
                                       (views.group(1) or "0") if views else "0")
        for i, body in enumerate(re.findall(
                r'<div data-testid="hoverCardParent">(.*?)</div>\s*(?:<article|</section|<br|$)', p.html,
                flags=re.S), start=1):
            follow = re.search(r'data-testid="([^"-]*)-(?:un)?follow"', body)
            following = re.search(r'<a href="/([^/"]+)/following"><span>([^<]*)</span>', body)
            followers = re.search(r'<a href="[^"]*/verified_followers"><span>([^<]*)</span>', body)
            hovers[(p.page_id, i)] = ("@" + following.group(1) if following else None,
                                      follow.group(1) if follow else None,
                                      (following.group(2) or "0") if following else "0",
                                      (followers.group(1) or "0") if followers else "0")
    got = {(r.page_id, r.position): (r.reply_cnt, r.retweet_cnt, r.analytics_cnt)
           for r in parse_cards(read_table(spark, base, "timeline_pages")).collect()}
    assert got == cards
    got = {(r.page_id, r.position): (r.handle, r.user_id, r.following_cnt, r.followers_cnt)
           for r in parse_profiles(read_table(spark, base, "timeline_pages")).collect()}
    assert got == hovers


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_identity_and_content_against_plain_text_search(spark, data_root, data):
    """Name, handle, time, badge, avatar and text, recomputed with regular expressions."""
    import html as htmllib
    import os
    import re
    from brandpulse.sources.tables import read_table
    base = os.path.join(data_root, data)
    want = {}
    for p in read_table(spark, base, "timeline_pages").collect():
        pos = 0
        for attrs, body in re.findall(r"<article\b([^>]*)>(.*?)</article>", p.html, flags=re.S):
            if "disabled" in attrs or 'data-testid="tweet"' not in attrs:
                continue
            pos += 1
            name = re.search(r'data-testid="User-Name"><span>([^<]*)</span>', body)
            handle = next((t for t in re.findall(r"<span>([^<]*)</span>", body) if "@" in htmllib.unescape(t)), None)
            time = re.search(r'<time datetime="([^"]*)"', body)
            avatar = re.search(r'data-testid="Tweet-User-Avatar"><img src="([^"]*)"', body)
            block = re.search(r'<div data-testid="tweetText"[^>]*>(.*?)</div>', body, flags=re.S)
            content = "".join(t for _, t in re.findall(r"<(span|a)\b[^>]*>(.*?)</\1>", block.group(1))) \
                if block else ""
            want[(p.page_id, pos)] = (
                htmllib.unescape(name.group(1)) if name else None,
                htmllib.unescape(handle) if handle is not None else None,
                time.group(1) if time else None, 'data-testid="icon-verified"' in body,
                htmllib.unescape(avatar.group(1)) if avatar else "", htmllib.unescape(content))
    got = {(r.page_id, r.position): (r.user, r.handle, r.date_time, r.verified, r.profile_img, r.content)
           for r in parse_cards(read_table(spark, base, "timeline_pages")).collect()}
    assert got == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_entities_against_plain_text_search(spark, data_root, data):
    """Hashtags, mentions and escaped emoji, recomputed with regular expressions."""
    import html as htmllib
    import os
    import re
    from brandpulse.sources.pages import escape_emoji
    from brandpulse.sources.tables import read_table
    base = os.path.join(data_root, data)
    want = {}
    for p in read_table(spark, base, "timeline_pages").collect():
        pos = 0
        for attrs, body in re.findall(r"<article\b([^>]*)>(.*?)</article>", p.html, flags=re.S):
            if "disabled" in attrs or 'data-testid="tweet"' not in attrs:
                continue
            pos += 1
            tags = [htmllib.unescape(t) for t in re.findall(r'<a href="[^"]*src=hashtag_click[^"]*">([^<]*)</a>', body)]
            block = re.search(r'<div data-testid="tweetText"[^>]*>(.*?)</div>', body, flags=re.S)
            inner = block.group(1) if block else ""
            mentions = [htmllib.unescape(t) for t in re.findall(r"<a\b[^>]*>([^<]*)</a>", inner)
                        if "@" in htmllib.unescape(t)]
            emojis = [escape_emoji(htmllib.unescape(alt)) for src, alt in
                      re.findall(r'<img src="([^"]*)" alt="([^"]*)">', inner) if "emoji" in src]
            want[(p.page_id, pos)] = (tags, mentions, emojis)
    got = {(r.page_id, r.position): (list(r.tags), list(r.mentions), list(r.emojis))
           for r in parse_cards(read_table(spark, base, "timeline_pages")).collect()}
    assert got == want
