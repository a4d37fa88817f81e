"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over views named after the stored tables
(``topic_records``, ``forum_posts``, ...). The tests run them in DuckDB and
compare with the Spark jobs; they share no code with the jobs except the
regular-expression classes and word lists, which are data.

DuckDB differs from Spark in ways the SQL accounts for: its JSON reader
accepts a bare NaN (strict Spark parsing rejects the payload), and its
``regexp_replace`` needs the ``'g'`` flag to replace every match.
"""

from __future__ import annotations

from brandpulse.functions.stopwords import MODEL_STOP_WORDS
from brandpulse.functions.text import (
    ASCII_SPACE, ASCII_TAGS, DELETED_MARKER, EMOJI, FORUM_LINKS, GIF_MARKER, IRRELEVANT,
    TRAINING_LINKS, TWEET_LINKS, UNICODE_SPACE, UNICODE_TAGS)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _rx(text: str, pattern: str, repl: str = "") -> str:
    return f"regexp_replace({text}, {_q(pattern)}, {_q(repl)}, 'g')"


_STOP_LIST = "[" + ", ".join(_q(w) for w in MODEL_STOP_WORDS) + "]"
_USPACE_TRIM = f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$"


def _finish(c: str) -> str:
    c = _rx(f"lower({c})", f"[^a-zA-Z{UNICODE_SPACE}]")
    c = _rx(c, f"[{UNICODE_SPACE}]+", " ")
    return f"coalesce(trim({c}), '')"


def clean_tweet_sql(text: str) -> str:
    return _finish(_rx(_rx(text, TWEET_LINKS), UNICODE_TAGS))


def clean_forum_sql(text: str) -> str:
    c = _rx(text, FORUM_LINKS)
    for p in (EMOJI, GIF_MARKER, DELETED_MARKER, UNICODE_TAGS):
        c = _rx(c, p)
    return _finish(c)


def clean_training_sql(text: str) -> str:
    c = _rx(_rx(text, TRAINING_LINKS), ASCII_TAGS)
    return _rx(f"lower({c})", f"[^a-zA-Z{ASCII_SPACE}]")


def relevant_sql(text: str) -> str:
    return f"coalesce(NOT regexp_matches({text}, {_q(IRRELEVANT)}), false)"


def norm_product_sql(p: str) -> str:
    return f"nullif(lower({_rx(p, _USPACE_TRIM)}), '')"


def day_sql(epoch: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor({epoch} / 86400) AS INTEGER) AS VARCHAR)"


# A payload is usable JSON when it parses and holds no bare NaN or Infinity.
_VALID = ("(json_valid(v) AND NOT regexp_matches(v, "
          "'[:\\[,][ \\t\\r\\n]*-?(NaN|Infinity)[ \\t\\r\\n]*[,}\\]]'))")


def _field(name: str) -> str:
    return f"CASE WHEN {_VALID} THEN json_extract_string(v, '$.{name}') END"


_SCORE = (f"CASE WHEN {_VALID} AND json_type(v, '$.score') IN ('BIGINT', 'UBIGINT') "
          "AND TRY_CAST(json_extract_string(v, '$.score') AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
          "THEN CAST(json_extract_string(v, '$.score') AS INTEGER) END")

def decoded_sql(topic: str, extra: str = "") -> str:
    """Decoded payload fields of one topic; ``extra`` adds record columns such as the timestamp."""
    fields = [f"{_field('product')} AS product", f"{_field('text')} AS text"]
    if topic == "reddits":
        fields += [f"{_field('author')} AS author", f"{_SCORE} AS score", f"{_field('created')} AS created"]
    more = f"{extra}, " if extra else ""
    return f"""
  SELECT topic, "partition", "offset", {more}{', '.join(fields)}
  FROM (SELECT topic, "partition", "offset", {more}decode(value) AS v FROM topic_records
        WHERE topic = '{topic}')"""


DECODED_TWEETS = decoded_sql("tweets")
DECODED_FORUM = decoded_sql("reddits")


def _scored(items: str, key: str, clean: str) -> str:
    """``items`` (a subquery with ``key`` columns and ``clean``) plus ``prediction``."""
    return f"""
  WITH items AS ({items}),
  w AS (SELECT * FROM sentiment_weights),
  b AS (SELECT class_index, class_name, weight AS b FROM w WHERE term IS NULL),
  tw AS (SELECT term, class_index, weight FROM w
         WHERE term IS NOT NULL AND NOT list_contains({_STOP_LIST}, lower(term))),
  toks AS (SELECT {key}, unnest(string_split({clean}, ' ')) AS tok FROM items),
  sums AS (SELECT {key}, class_index, sum(weight) AS s FROM toks JOIN tw ON tok = term
           GROUP BY ALL),
  margins AS (SELECT {', '.join('i.' + k.strip() for k in key.split(','))}, b.class_index,
                     b.class_name, b.b + coalesce(sums.s, 0) AS m
              FROM items i CROSS JOIN b
              LEFT JOIN sums ON {' AND '.join(f'sums.{k.strip()} IS NOT DISTINCT FROM i.{k.strip()}' for k in key.split(','))}
                AND sums.class_index = b.class_index),
  pred AS (SELECT {key}, class_name AS prediction FROM margins
           QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY m DESC, class_index) = 1)
  SELECT items.*, pred.prediction FROM items JOIN pred USING ({key})"""


_KEY = 'topic, "partition", "offset"'

SCORED_TWEETS = _scored(
    f"SELECT topic, \"partition\", \"offset\", product, {clean_tweet_sql('text')} AS text "
    f"FROM ({DECODED_TWEETS})", _KEY, "text")

SCORED_FORUM = _scored(
    f"SELECT *, {clean_forum_sql('text')} AS clean FROM ({DECODED_FORUM})", _KEY, "clean")

SCORED_TWEETS_TS = _scored(
    f"SELECT topic, \"partition\", \"offset\", \"timestamp\", product, {clean_tweet_sql('text')} AS clean "
    f"FROM ({decoded_sql('tweets', '\"timestamp\"')})", _KEY, "clean")

SCORED_FORUM_TS = _scored(
    f"SELECT topic, \"partition\", \"offset\", \"timestamp\", product, {clean_forum_sql('text')} AS clean "
    f"FROM ({decoded_sql('reddits', '\"timestamp\"')})", _KEY, "clean")

DECODE_TWEET_MESSAGES = DECODED_TWEETS
DECODE_FORUM_MESSAGES = DECODED_FORUM

CLEAN_TWEET_TEXT = f"""
  SELECT topic, "partition", "offset", {clean_tweet_sql('text')} AS clean_text
  FROM ({DECODED_TWEETS})"""

SCORE_TWEET_TOPIC = f"""
  SELECT topic, "partition", "offset", product, text, prediction FROM ({SCORED_TWEETS})"""

SCORE_FORUM_TOPIC = f"""
  SELECT topic, "partition", "offset", product, text, author, score, created, prediction
  FROM ({SCORED_FORUM})"""

PRODUCT_SENTIMENT_REPORT = f"""
  WITH m AS (
    SELECT {norm_product_sql('product')} AS product, prediction FROM ({SCORED_TWEETS})
    UNION ALL
    SELECT {norm_product_sql('product')} AS product, prediction FROM ({SCORED_FORUM})),
  c AS (SELECT product, prediction, count(*) AS mentions FROM m
        WHERE product IS NOT NULL GROUP BY ALL)
  SELECT product, prediction, mentions,
         mentions / sum(mentions) OVER (PARTITION BY product) AS share FROM c"""

_FORUM_DAYS = f"""
  SELECT {norm_product_sql('product')} AS product,
         CASE WHEN regexp_full_match(created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(created AS DATE) END AS day,
         score, prediction, author
  FROM ({SCORED_FORUM})"""

DAILY_SENTIMENT_REPORT = f"""
  SELECT product, day, prediction, count(*) AS mentions, CAST(sum(score) AS BIGINT) AS score_sum
  FROM ({_FORUM_DAYS}) WHERE product IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

_DAILY_NEG = f"""
  SELECT product, day, count(*) AS mentions,
         count(*) FILTER (WHERE prediction = 'Negative') AS negative
  FROM ({_FORUM_DAYS}) WHERE product IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

ROLLING_SENTIMENT_7D = f"""
  SELECT a.product, a.day, CAST(sum(b.mentions) AS BIGINT) AS mentions_7d,
         CAST(sum(b.negative) AS BIGINT) AS negative_7d,
         sum(b.negative) / sum(b.mentions) AS negative_share_7d
  FROM ({_DAILY_NEG}) a JOIN ({_DAILY_NEG}) b
    ON a.product = b.product AND b.day BETWEEN a.day - 6 AND a.day
  GROUP BY a.product, a.day"""

SENTIMENT_ANOMALY_DAYS = f"""
  WITH d AS ({_DAILY_NEG}),
  x AS (
    SELECT a.product, a.day, a.mentions, a.negative / a.mentions AS negative_share,
           CAST(coalesce(sum(b.mentions), 0) AS BIGINT) AS baseline_mentions,
           sum(b.negative) / sum(b.mentions) AS baseline_share
    FROM d a LEFT JOIN d b ON a.product = b.product AND b.day BETWEEN a.day - 14 AND a.day - 1
    GROUP BY a.product, a.day, a.mentions, a.negative)
  SELECT * FROM x WHERE mentions >= 10 AND baseline_mentions >= 30
    AND negative_share - baseline_share >= 0.25"""

PRODUCT_LOOKUP = f"""
  SELECT topic, "partition", "offset", product, text, NULL::VARCHAR AS author, NULL::INTEGER AS score,
         NULL::VARCHAR AS created, prediction
  FROM ({SCORED_TWEETS}) WHERE {norm_product_sql('product')} = 'nimbus x2'
  UNION ALL
  SELECT topic, "partition", "offset", product, text, author, score, created, prediction
  FROM ({SCORED_FORUM}) WHERE {norm_product_sql('product')} = 'nimbus x2'"""

COUNT_VECTORIZE = f"""
  WITH d AS ({DECODED_FORUM}),
  vocab AS (SELECT DISTINCT term FROM sentiment_weights
            WHERE term IS NOT NULL AND NOT list_contains({_STOP_LIST}, lower(term))),
  toks AS (SELECT topic, "partition", "offset", unnest(string_split({clean_forum_sql('text')}, ' ')) AS term
           FROM d)
  SELECT topic, "partition", "offset", term, count(*) AS count
  FROM toks JOIN vocab USING (term) GROUP BY ALL"""

DUPLICATE_TOPIC_MESSAGES = """
  SELECT topic, decode(value) AS value_text, count(*) AS copies,
         arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
         arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
         min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
  FROM topic_records WHERE value IS NOT NULL
  GROUP BY topic, value HAVING count(*) >= 2"""

UPSERT_SCORED_MENTIONS = SCORE_FORUM_TOPIC

_LATEST_POSTS = """
  SELECT * FROM forum_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1"""

_LATEST_COMMENTS = """
  SELECT * FROM forum_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1"""

LATEST_POST_SNAPSHOTS = f"""
  SELECT p.post_id, community, title, selftext, author, score, created_utc, fetched_at,
         s.first_fetched_at, s.fetches
  FROM ({_LATEST_POSTS}) p
  JOIN (SELECT post_id, min(fetched_at) AS first_fetched_at, count(*) AS fetches
        FROM forum_posts GROUP BY post_id) s USING (post_id)"""

LATEST_COMMENT_SNAPSHOTS = f"""
  SELECT c.comment_id, post_id, parent_id, body, author, score, created_utc, fetched_at, s.fetches
  FROM ({_LATEST_COMMENTS}) c
  JOIN (SELECT comment_id, count(*) AS fetches FROM forum_comments GROUP BY comment_id) s
    USING (comment_id)"""

FORUM_UTC_DAYS = f"""
  SELECT 'post' AS kind, post_id AS item_id, {day_sql('created_utc')} AS created FROM ({_LATEST_POSTS})
  UNION ALL
  SELECT 'comment', comment_id, {day_sql('created_utc')} FROM ({_LATEST_COMMENTS})"""

RELEVANCE_FILTER = f"""
  SELECT comment_id, {relevant_sql('body')} AS relevant FROM ({_LATEST_COMMENTS})"""

CLEAN_FORUM_TEXT = f"""
  SELECT comment_id, fetched_at, {clean_forum_sql('body')} AS clean_text
  FROM (SELECT DISTINCT ON (comment_id, fetched_at) * FROM forum_comments)"""

THREAD_EXPAND = f"""
  SELECT c.comment_id, c.post_id, p.community, p.title, c.body, c.author, c.score
  FROM ({_LATEST_COMMENTS}) c JOIN ({_LATEST_POSTS}) p USING (post_id)"""

TOP_POSTS_PER_COMMUNITY = f"""
  SELECT lower(community) AS community,
         CAST(row_number() OVER (PARTITION BY lower(community) ORDER BY score DESC, post_id)
              AS INTEGER) AS rank, post_id, title, score
  FROM ({_LATEST_POSTS}) QUALIFY rank <= 10"""

_ENTRIES = f"""
  SELECT request_id, keyword, {_rx('keyword', _USPACE_TRIM)} AS k,
         coalesce(post_limit, 10) AS post_limit, as_of, CAST(position AS INTEGER) AS position,
         cs[position] AS entry
  FROM (SELECT *, CASE WHEN communities IS NULL OR len(communities) = 0 THEN ['gadgets']
                       ELSE communities END AS cs FROM watch_requests) r,
       (SELECT unnest(range(1, 1000)) AS position) p
  WHERE position <= len(cs) AND {_rx('keyword', _USPACE_TRIM)} <> ''"""

_MATCHES = f"""
  SELECT e.*, p.post_id, p.title, p.score, p.created_utc, p.author
  FROM ({_ENTRIES}) e JOIN ({_LATEST_POSTS}) p ON lower(p.community) = lower(e.entry)
  WHERE p.created_utc > epoch(e.as_of) - 30 * 86400 AND p.created_utc <= epoch(e.as_of)
    AND contains(lower(p.title), lower(e.k))"""

KEYWORD_SEARCH_POSTS = f"""
  SELECT request_id, position, post_id, title, score, created_utc FROM ({_MATCHES})"""

_KEPT_POSTS = f"""
  SELECT * FROM ({_MATCHES})
  QUALIFY row_number() OVER (PARTITION BY request_id, position ORDER BY score DESC, post_id)
          <= post_limit"""

_MENTIONS = f"""
  WITH kept AS (SELECT * FROM ({_KEPT_POSTS}) WHERE {relevant_sql('title')})
  SELECT request_id, position, entry AS community, 'post' AS kind, post_id AS item_id, post_id,
         keyword AS product, title AS text, coalesce(author, 'N/A') AS author, score,
         {day_sql('created_utc')} AS created
  FROM kept
  UNION ALL
  SELECT k.request_id, k.position, k.entry, 'comment', c.comment_id, c.post_id, k.keyword, c.body,
         coalesce(c.author, 'N/A'), c.score, {day_sql('c.created_utc')}
  FROM kept k JOIN ({_LATEST_COMMENTS}) c ON c.post_id = k.post_id
  WHERE {relevant_sql('c.body')}"""

COLLECT_FORUM_MENTIONS = _MENTIONS

RUNNING_INGEST_COUNT = f"""
  WITH sent AS (SELECT request_id, position, count(*) AS n FROM ({_MENTIONS}) GROUP BY ALL),
  e AS (SELECT e.request_id, e.position, e.entry AS community, coalesce(s.n, 0) AS sent
        FROM ({_ENTRIES}) e LEFT JOIN sent s USING (request_id, position))
  SELECT request_id, position, community, CAST(sent AS BIGINT) AS sent,
         CAST(sum(sent) OVER (PARTITION BY request_id ORDER BY position
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
  FROM e"""

COLLECTION_STATUS = f"""
  WITH m AS (SELECT request_id, count(*) FILTER (WHERE kind = 'post') AS posts,
                    count(*) FILTER (WHERE kind = 'comment') AS comments
             FROM ({_MENTIONS}) GROUP BY request_id)
  SELECT r.request_id,
         CASE WHEN {_rx('r.keyword', _USPACE_TRIM)} = '' THEN 'rejected'
              WHEN coalesce(m.posts, 0) + coalesce(m.comments, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
         CAST(coalesce(m.posts, 0) AS BIGINT) AS posts, CAST(coalesce(m.comments, 0) AS BIGINT) AS comments,
         CAST(coalesce(m.posts, 0) + coalesce(m.comments, 0) AS BIGINT) AS mentions
  FROM watch_requests r LEFT JOIN m USING (request_id)"""

_COMMENTS_WITH_COMMUNITY = f"""
  SELECT c.*, lower(p.community) AS community
  FROM ({_LATEST_COMMENTS}) c JOIN ({_LATEST_POSTS}) p USING (post_id)"""

COMMUNITY_SENTIMENT = f"""
  WITH items AS (
    SELECT row_number() OVER () AS item, community, text FROM (
      SELECT lower(community) AS community, title AS text FROM ({_LATEST_POSTS})
      UNION ALL
      SELECT community, body FROM ({_COMMENTS_WITH_COMMUNITY}))),
  scored AS ({_scored(f"SELECT item, community, {clean_forum_sql('text')} AS clean FROM items",
                      "item", "clean")})
  SELECT community, prediction, count(*) AS items,
         count(*) / sum(count(*)) OVER (PARTITION BY community) AS share
  FROM scored GROUP BY community, prediction"""

THREAD_SENTIMENT = f"""
  WITH scored AS ({_scored(
      "SELECT comment_id, post_id, " + clean_forum_sql('body') + " AS clean FROM (" + _LATEST_COMMENTS
      + ") WHERE post_id IN (SELECT post_id FROM forum_posts)", "comment_id", "clean")})
  SELECT post_id, count(*) AS comments,
         count(*) FILTER (WHERE prediction = 'Negative') AS negative,
         count(*) FILTER (WHERE prediction = 'Positive') AS positive,
         count(*) FILTER (WHERE prediction = 'Neutral') AS neutral,
         count(*) FILTER (WHERE prediction = 'Irrelevant') AS irrelevant,
         count(*) FILTER (WHERE prediction = 'Positive')
           - count(*) FILTER (WHERE prediction = 'Negative') AS net
  FROM scored GROUP BY post_id"""

AUTHOR_ACTIVITY = f"""
  WITH a AS (SELECT community, author, count(*) AS comments, CAST(sum(score) AS BIGINT) AS total_score
             FROM ({_COMMENTS_WITH_COMMUNITY}) WHERE author IS NOT NULL GROUP BY ALL)
  SELECT community, CAST(row_number() OVER (PARTITION BY community
                         ORDER BY comments DESC, total_score DESC, author) AS INTEGER) AS rank,
         author, comments, total_score
  FROM a QUALIFY rank <= 10"""

AUTHOR_ACTIVITY_SESSIONS = f"""
  WITH c AS (SELECT author, created_utc AS t,
                    lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) AS prev
             FROM ({_LATEST_COMMENTS}) WHERE author IS NOT NULL),
  s AS (SELECT author, t, sum(CASE WHEN prev IS NULL OR t - prev >= 1800 THEN 1 ELSE 0 END)
                          OVER (PARTITION BY author ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
        FROM c)
  SELECT author, min(t) AS session_start, max(t) AS session_end, count(*) AS comments
  FROM s GROUP BY author, sid"""

COMMENT_THREAD_DEPTH = f"""
  WITH RECURSIVE c AS ({_LATEST_COMMENTS}),
  t(comment_id, root_post_id, depth) AS (
    SELECT comment_id, substr(parent_id, 4), 1 FROM c WHERE starts_with(parent_id, 't3_')
    UNION ALL
    SELECT c.comment_id, t.root_post_id, t.depth + 1
    FROM c JOIN t ON c.parent_id = 't1_' || t.comment_id)
  SELECT c.comment_id, c.post_id, t.root_post_id, CAST(t.depth AS INTEGER) AS depth,
         t.comment_id IS NULL AS orphan
  FROM c LEFT JOIN t USING (comment_id)"""

LABEL_DISTRIBUTION = """
  SELECT split, product, label, count(*) AS rows,
         count(*) / sum(count(*)) OVER (PARTITION BY split, product) AS share
  FROM labelled_tweets GROUP BY split, product, label"""

CLEAN_TRAINING_TEXT = f"""
  SELECT tweet_id, text, {clean_training_sql('text')} AS clean_text FROM labelled_tweets"""

INDEX_LABELS = """
  WITH c AS (SELECT label, count(*) FILTER (WHERE split = 'train') AS train_count,
                    count(*) FILTER (WHERE split = 'validation') AS validation_count
             FROM labelled_tweets WHERE text IS NOT NULL GROUP BY label)
  SELECT label, CAST(row_number() OVER (ORDER BY train_count DESC, label) - 1 AS INTEGER) AS label_index,
         train_count, validation_count
  FROM c WHERE train_count > 0"""

_FIXED_VALIDATION = _scored(
    "SELECT row_number() OVER () AS row_id, label, " + clean_tweet_sql('text') + " AS clean "
    "FROM labelled_tweets WHERE split = 'validation' AND text IS NOT NULL", "row_id", "clean")

CONFUSION_MATRIX_FIXED = f"""
  SELECT label, prediction, count(*) AS rows FROM ({_FIXED_VALIDATION}) GROUP BY ALL"""

EVALUATE_FIXED_MODEL = f"""
  WITH s AS ({_FIXED_VALIDATION}),
  per AS (
    SELECT l.label, l.support, l.tp, coalesce(p.predicted, 0) AS predicted
    FROM (SELECT label, count(*) AS support, count(*) FILTER (WHERE label = prediction) AS tp
          FROM s GROUP BY label) l
    LEFT JOIN (SELECT prediction AS label, count(*) AS predicted FROM s GROUP BY prediction) p
      USING (label)),
  m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
               tp / support AS r FROM per),
  f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)
  SELECT 'accuracy' AS metric, sum(tp) / sum(support) AS value FROM f
  UNION ALL SELECT 'weightedPrecision', sum(p * support) / sum(support) FROM f
  UNION ALL SELECT 'weightedRecall', sum(r * support) / sum(support) FROM f
  UNION ALL SELECT 'weightedF1', sum(f1 * support) / sum(support) FROM f"""

PRODUCT_SHARE_OF_VOICE = f"""
  WITH m AS (
    SELECT "timestamp", {norm_product_sql('product')} AS product, prediction FROM ({SCORED_TWEETS_TS})
    UNION ALL
    SELECT "timestamp", {norm_product_sql('product')} AS product, prediction FROM ({SCORED_FORUM_TS})),
  d AS (SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS DATE) AS day,
               product, count(*) AS mentions, count(*) FILTER (WHERE prediction = 'Negative') AS negative
        FROM m WHERE product IS NOT NULL GROUP BY ALL)
  SELECT day, product, mentions, mentions / sum(mentions) OVER (PARTITION BY day) AS share_of_voice,
         negative / mentions AS negative_share FROM d"""

AUTHOR_SENTIMENT_PROFILE = f"""
  WITH s AS ({_scored(
      "SELECT comment_id, author, " + clean_forum_sql('body') + " AS clean FROM (" + _LATEST_COMMENTS
      + ") WHERE author IS NOT NULL", "comment_id", "clean")})
  SELECT author, count(*) AS comments,
         count(*) FILTER (WHERE prediction = 'Negative') / count(*) AS negative_share,
         count(*) FILTER (WHERE prediction = 'Positive') / count(*) AS positive_share,
         count(*) FILTER (WHERE prediction = 'Neutral') / count(*) AS neutral_share,
         count(*) FILTER (WHERE prediction = 'Irrelevant') / count(*) AS irrelevant_share
  FROM s GROUP BY author"""

THREAD_SENTIMENT_BY_DAY = f"""
  WITH scored AS ({_scored(
      "SELECT comment_id, post_id, CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE)"
      " AS day, " + clean_forum_sql('body') + " AS clean FROM (" + _LATEST_COMMENTS
      + ") WHERE post_id IN (SELECT post_id FROM forum_posts)", "comment_id", "clean")})
  SELECT post_id, day, count(*) AS comments,
         count(*) FILTER (WHERE prediction = 'Negative') AS negative,
         count(*) FILTER (WHERE prediction = 'Positive') AS positive,
         count(*) FILTER (WHERE prediction = 'Neutral') AS neutral,
         count(*) FILTER (WHERE prediction = 'Irrelevant') AS irrelevant,
         count(*) FILTER (WHERE prediction = 'Positive')
           - count(*) FILTER (WHERE prediction = 'Negative') AS net
  FROM scored GROUP BY post_id, day"""

PRODUCT_MENTION_VELOCITY = f"""
  WITH m AS (
    SELECT "timestamp", {norm_product_sql('product')} AS product FROM ({SCORED_TWEETS_TS})
    UNION ALL
    SELECT "timestamp", {norm_product_sql('product')} AS product FROM ({SCORED_FORUM_TS})),
  d AS (SELECT product, CAST(DATE '1970-01-01' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS DATE) AS day,
               count(*) AS mentions FROM m WHERE product IS NOT NULL GROUP BY ALL)
  SELECT a.product, a.day, a.mentions, coalesce(b.mentions, 0) AS previous_mentions,
         a.mentions - coalesce(b.mentions, 0) AS change,
         CASE WHEN coalesce(b.mentions, 0) = 0 THEN NULL
              ELSE (a.mentions - b.mentions) / b.mentions END AS growth
  FROM d a LEFT JOIN d b ON a.product = b.product AND b.day = a.day - 1"""

CROSS_COMMUNITY_AUTHORS = f"""
  SELECT author, count(DISTINCT community) AS communities, count(*) AS comments,
         list_sort(list(DISTINCT community)) AS community_list
  FROM ({_COMMENTS_WITH_COMMUNITY}) WHERE author IS NOT NULL
  GROUP BY author HAVING count(DISTINCT community) >= 2"""

# The model tokenizer: lower-case, split at each ASCII white-space character,
# trailing empty pieces dropped; '' alone gives [''].
def _java_tokens(text: str) -> str:
    parts = f"regexp_split_to_array(lower({text}), '[\\t-\\r ]')"
    keep = (f"len({parts}) - coalesce(list_position(list_reverse(list_transform({parts}, lambda x: x <> '')),"
            f" true), len({parts}) + 1) + 1")
    return f"CASE WHEN {text} = '' THEN [''] ELSE list_slice({parts}, 1, {keep}) END"


def _without_stop_words(tokens: str) -> str:
    return f"list_filter({tokens}, lambda t: NOT list_contains({_STOP_LIST}, lower(t)))"


_TRAINING_TOKENS = f"""
  SELECT row_number() OVER () AS doc, tweet_id, split, label, clean_text,
         {_java_tokens('clean_text')} AS tokens,
         {_without_stop_words(_java_tokens('clean_text'))} AS filtered
  FROM (SELECT *, {clean_training_sql('text')} AS clean_text FROM labelled_tweets WHERE text IS NOT NULL)"""

TOKENIZE_TEXT = f"SELECT tweet_id, clean_text, tokens FROM ({_TRAINING_TOKENS})"

REMOVE_STOP_WORDS = f"SELECT tweet_id, tokens, filtered FROM ({_TRAINING_TOKENS})"

FIT_VOCABULARY = f"""
  WITH t AS (SELECT doc, unnest(filtered) AS term FROM ({_TRAINING_TOKENS}) WHERE split = 'train'),
  s AS (SELECT term, count(DISTINCT doc) AS doc_freq, count(*) AS term_count FROM t GROUP BY term)
  SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term, doc_freq, term_count
  FROM s WHERE doc_freq >= 5 QUALIFY term_index < 10000"""

TOP_TERMS_PER_CLASS = f"""
  WITH t AS (SELECT label, unnest(filtered) AS term FROM ({_TRAINING_TOKENS}) WHERE split = 'train'),
  c AS (SELECT label, term, count(*) AS occurrences FROM t WHERE term <> '' GROUP BY ALL)
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, term) AS INTEGER) AS rank,
         term, occurrences
  FROM c QUALIFY rank <= 20"""

PREPARE_TRAINING_SETS = f"""
  WITH r AS (SELECT * FROM labelled_tweets WHERE text IS NOT NULL),
  l AS (SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS idx
        FROM r WHERE split = 'train' GROUP BY label)
  SELECT r.split, r.tweet_id, r.product, r.label, CAST(l.idx AS DOUBLE) AS label_index,
         {clean_training_sql('r.text')} AS clean_text
  FROM r JOIN l USING (label)"""

PREDICT_SENTIMENT_MARGINS = f"""
  WITH d AS ({DECODED_FORUM}),
  items AS (SELECT topic, "partition", "offset", {clean_forum_sql('text')} AS clean FROM d),
  w AS (SELECT * FROM sentiment_weights),
  b AS (SELECT class_index, class_name, weight AS b FROM w WHERE term IS NULL),
  tw AS (SELECT term, class_index, weight FROM w
         WHERE term IS NOT NULL AND NOT list_contains({_STOP_LIST}, lower(term))),
  toks AS (SELECT topic, "partition", "offset", unnest(string_split(clean, ' ')) AS tok FROM items),
  sums AS (SELECT topic, "partition", "offset", class_index, sum(weight) AS s
           FROM toks JOIN tw ON tok = term GROUP BY ALL),
  m AS (SELECT i.topic, i."partition", i."offset", b.class_index, b.class_name, b.b + coalesce(sums.s, 0) AS m
        FROM items i CROSS JOIN b LEFT JOIN sums ON sums.topic = i.topic AND sums."partition" = i."partition"
          AND sums."offset" = i."offset" AND sums.class_index = b.class_index),
  agg AS (SELECT topic, "partition", "offset", list(m ORDER BY class_index) AS margins,
                 arg_max(class_index, (m, -class_index)) AS prediction_index,
                 arg_max(class_name, (m, -class_index)) AS prediction
          FROM m GROUP BY ALL)
  SELECT topic, "partition", "offset", margins,
         list_transform(margins, lambda x: exp(x - list_max(margins))
                        / list_sum(list_transform(margins, lambda y: exp(y - list_max(margins))))) AS probabilities,
         CAST(prediction_index AS INTEGER) AS prediction_index, prediction
  FROM agg"""

WINDOWED_SENTIMENT_COUNTS = f"""
  WITH m AS (
    SELECT "timestamp", {norm_product_sql('product')} AS product, prediction FROM ({SCORED_TWEETS_TS})
    UNION ALL
    SELECT "timestamp", {norm_product_sql('product')} AS product, prediction FROM ({SCORED_FORUM_TS}))
  SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
         time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
         product, prediction, count(*) AS mentions
  FROM m WHERE product IS NOT NULL GROUP BY ALL"""

COMMENT_SUBTREE_SIZES = f"""
  WITH RECURSIVE c AS (SELECT comment_id, CASE WHEN starts_with(parent_id, 't1_')
                                          THEN substr(parent_id, 4) END AS parent FROM ({_LATEST_COMMENTS})),
  e AS (SELECT c.comment_id AS child, c.parent FROM c JOIN c p ON c.parent = p.comment_id),
  up(anc, node) AS (SELECT parent, child FROM e
                    UNION ALL SELECT e.parent, up.node FROM up JOIN e ON e.child = up.anc)
  SELECT c.comment_id,
         (SELECT count(*) FROM e WHERE e.parent = c.comment_id) AS replies,
         coalesce((SELECT count(*) FROM up WHERE up.anc = c.comment_id), 0) AS descendants
  FROM c"""

# For comments without parent cycles.
AUTHOR_INFLUENCE = f"""
  SELECT author, count(*) AS comments, CAST(sum(descendants) AS BIGINT) AS replies_drawn
  FROM ({_LATEST_COMMENTS}) JOIN ({COMMENT_SUBTREE_SIZES}) USING (comment_id)
  WHERE author IS NOT NULL GROUP BY author"""

_MENTION_ROWS = f"SELECT * FROM ({_MENTIONS})"

FORUM_CSV_EXPORT = f"""
  SELECT request_id, author AS "Author", text AS "Title", score AS "Score", created AS "Date",
         product AS "Product" FROM ({_MENTION_ROWS})"""

PUBLISH_FORUM_MENTIONS = f"""
  SELECT request_id, position, item_id, 'reddits' AS topic,
         to_json({{'product': product, 'text': text, 'author': author, 'score': score, 'created': created}})::VARCHAR
           AS value
  FROM ({_MENTION_ROWS})"""

BACKFILL_TWEET_TOPIC = """
  SELECT CAST(row_number() OVER (ORDER BY tweet_id, text NULLS FIRST, product NULLS FIRST) AS INTEGER) AS seq,
         'tweets' AS topic, to_json({'product': product, 'text': text})::VARCHAR AS value
  FROM labelled_tweets WHERE split = 'validation'
  QUALIFY seq <= 50"""

LABELLED_CSV_SCAN = """
  SELECT tweet_id AS "Id", product AS "Product", label AS "Label", text AS "Text", split
  FROM labelled_tweets"""

HEADERED_CSV_ROUNDTRIP = "SELECT tweet_id, product, label, text, split FROM labelled_tweets"

PERSIST_CLEANING_STAGE = f"""
  SELECT comment_id, fetched_at, 'forum' AS profile, {clean_forum_sql('body')} AS clean_text
  FROM (SELECT DISTINCT ON (comment_id, fetched_at) * FROM forum_comments)"""

APPROX_TOP_TERMS = f"""
  WITH t AS (SELECT unnest(string_split({clean_forum_sql('body')}, ' ')) AS term FROM ({_LATEST_COMMENTS}))
  SELECT term, count(*) AS estimate FROM t
  WHERE term <> '' AND NOT list_contains({_STOP_LIST}, term)
  GROUP BY term ORDER BY estimate DESC, term LIMIT 100"""

_INT_KINDS = "('BIGINT', 'UBIGINT')"
_PRESENT = "coalesce(json_type(v, '$.{f}'), 'NULL') <> 'NULL'"

VALIDATE_TOPIC_MESSAGES = f"""
  WITH r AS (SELECT topic, "partition", "offset", value, decode(value) AS v FROM topic_records),
  c AS (
    SELECT topic, "partition", "offset", v,
      CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN NOT {_VALID} OR json_type(v) <> 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_type(v, '$.text'), '') <> 'VARCHAR' THEN 'missing_text'
        WHEN topic = 'reddits' AND {_PRESENT.format(f='score')}
             AND NOT (json_type(v, '$.score') IN {_INT_KINDS}
                      AND coalesce(TRY_CAST(json_extract_string(v, '$.score') AS BIGINT)
                                   BETWEEN -2147483648 AND 2147483647, false)) THEN 'bad_score'
        WHEN topic = 'reddits' AND {_PRESENT.format(f='created')}
             AND NOT (json_type(v, '$.created') = 'VARCHAR'
                      AND coalesce(regexp_full_match(json_extract_string(v, '$.created'),
                                                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
                      AND TRY_CAST(json_extract_string(v, '$.created') AS DATE) IS NOT NULL) THEN 'bad_created'
      END AS reason
    FROM r)
  SELECT topic, "partition", "offset", reason, v AS value_text FROM c WHERE reason IS NOT NULL"""

PRODUCT_AUDIENCE_OVERLAP = f"""
  WITH a AS (SELECT DISTINCT {norm_product_sql('product')} AS product, author FROM ({DECODED_FORUM})
             WHERE {norm_product_sql('product')} IS NOT NULL AND author <> 'N/A'),
  n AS (SELECT product, count(*) AS authors FROM a GROUP BY product),
  s AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS shared_authors
        FROM a x JOIN a y ON x.author = y.author AND x.product < y.product GROUP BY ALL)
  SELECT product_a, product_b, na.authors AS authors_a, nb.authors AS authors_b, shared_authors,
         shared_authors / (na.authors + nb.authors - shared_authors) AS overlap
  FROM s JOIN n na ON na.product = product_a JOIN n nb ON nb.product = product_b"""

_TOKENS = (f"list_filter(string_split({{clean}}, ' '), lambda t: t <> '' AND NOT list_contains({_STOP_LIST}, t))")

PRODUCT_COMPLAINT_TERMS = f"""
  WITH m AS (
    SELECT {norm_product_sql('product')} AS product, prediction, {_TOKENS.format(clean='text')} AS tokens
    FROM ({SCORED_TWEETS})
    UNION ALL
    SELECT {norm_product_sql('product')}, prediction, {_TOKENS.format(clean='clean')} FROM ({SCORED_FORUM})),
  p AS (SELECT product, count(*) AS n, count(*) FILTER (WHERE prediction = 'Negative') AS negative FROM m GROUP BY product),
  t AS (SELECT product, prediction, unnest(list_distinct(tokens)) AS term FROM m WHERE product IS NOT NULL)
  SELECT product, term, count(*) FILTER (WHERE prediction = 'Negative') AS negative_mentions, count(*) AS mentions,
         (negative_mentions / any_value(negative)) / (count(*) / any_value(n)) AS lift
  FROM t JOIN p USING (product) GROUP BY product, term HAVING negative_mentions >= 5"""

VOCABULARY_COVERAGE = f"""
  WITH v AS (SELECT list(term) AS terms FROM ({FIT_VOCABULARY}) WHERE term <> ''),
  m AS (
    SELECT topic, CAST("timestamp" AS DATE) AS day, {_TOKENS.format(clean=clean_tweet_sql('text'))} AS tokens
    FROM ({decoded_sql('tweets', '"timestamp"')})
    UNION ALL
    SELECT topic, CAST("timestamp" AS DATE), {_TOKENS.format(clean=clean_forum_sql('text'))}
    FROM ({decoded_sql('reddits', '"timestamp"')}))
  SELECT topic, day, count(*) AS messages, CAST(sum(len(tokens)) AS BIGINT) AS tokens,
         CAST(sum(len(list_filter(tokens, lambda t: list_contains(terms, t)))) AS BIGINT) AS known_tokens,
         sum(len(list_filter(tokens, lambda t: list_contains(terms, t)))) / nullif(sum(len(tokens)), 0) AS coverage
  FROM m CROSS JOIN v GROUP BY topic, day"""


def _string_of(key: str) -> str:
    return f"CASE WHEN json_type(v, '$.{key}') = 'VARCHAR' THEN json_extract_string(v, '$.{key}') END"


RECOVER_MISREAD_TWEETS = _scored(f"""
  SELECT topic, "partition", "offset", tweet_id, "user", product, {clean_tweet_sql('coalesce(tweet, other)')} AS text
  FROM (SELECT topic, "partition", "offset", {_string_of('id')} AS tweet_id, {_string_of('user')} AS "user",
               {_string_of('product')} AS product, {_string_of('text')} AS read, {_string_of('tweet')} AS tweet,
               {_string_of('Text')} AS other
        FROM (SELECT topic, "partition", "offset", decode(value) AS v FROM topic_records WHERE topic = 'tweets')
        WHERE {_VALID} AND json_type(v) = 'OBJECT')
  WHERE read IS NULL AND coalesce(tweet, other) IS NOT NULL""", _KEY, "text")

_SCORED_COMMENTS = _scored(
    f"SELECT *, {clean_forum_sql('body')} AS clean FROM ({_LATEST_COMMENTS})", "comment_id", "clean")

UNANSWERED_COMPLAINTS = f"""
  SELECT t.request_id, c.comment_id, c.post_id, c.author, c.body, c.score, c.created_utc
  FROM (SELECT DISTINCT request_id, post_id FROM ({_MATCHES})) t JOIN ({_SCORED_COMMENTS}) c USING (post_id)
  WHERE c.prediction = 'Negative'
    AND 't1_' || c.comment_id NOT IN (SELECT parent_id FROM ({_LATEST_COMMENTS}))"""

_SCORED_MENTIONS = _scored(
    f"SELECT row_number() OVER () AS n, *, {clean_forum_sql('text')} AS clean FROM ({_MENTIONS})", "n", "clean")

WATCH_REQUEST_REPORT = f"""
  SELECT request_id, product, prediction, count(*) AS mentions,
         count(*) / sum(count(*)) OVER (PARTITION BY request_id) AS share, CAST(sum(score) AS BIGINT) AS score_sum
  FROM ({_SCORED_MENTIONS}) GROUP BY request_id, product, prediction"""

OPINION_CHANGES = f"""
  WITH sent AS (
    SELECT topic, "partition", "offset", "timestamp" FROM topic_records WHERE topic = 'reddits' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1),
  m AS (
    SELECT {norm_product_sql('product')} AS product, author, prediction,
           (TRY_CAST(created AS DATE), "timestamp", "partition", "offset") AS moment
    FROM ({SCORED_FORUM}) JOIN sent USING (topic, "partition", "offset")
    WHERE {norm_product_sql('product')} IS NOT NULL AND author <> 'N/A' AND prediction <> 'Irrelevant'
      AND regexp_full_match(created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(created AS DATE) IS NOT NULL),
  a AS (SELECT product, author, arg_min(prediction, moment) AS first_prediction, arg_max(prediction, moment) AS latest_prediction
        FROM m GROUP BY ALL HAVING count(*) > 1)
  SELECT product, first_prediction, latest_prediction, count(*) AS authors,
         count(*) / sum(count(*)) OVER (PARTITION BY product, first_prediction) AS share
  FROM a GROUP BY product, first_prediction, latest_prediction"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "decode_tweet_messages": DECODE_TWEET_MESSAGES,
    "decode_forum_messages": DECODE_FORUM_MESSAGES,
    "clean_tweet_text": CLEAN_TWEET_TEXT,
    "score_tweet_topic": SCORE_TWEET_TOPIC,
    "score_forum_topic": SCORE_FORUM_TOPIC,
    "product_sentiment_report": PRODUCT_SENTIMENT_REPORT,
    "daily_sentiment_report": DAILY_SENTIMENT_REPORT,
    "rolling_sentiment_7d": ROLLING_SENTIMENT_7D,
    "sentiment_anomaly_days": SENTIMENT_ANOMALY_DAYS,
    "product_lookup": PRODUCT_LOOKUP,
    "count_vectorize": COUNT_VECTORIZE,
    "duplicate_topic_messages": DUPLICATE_TOPIC_MESSAGES,
    "upsert_scored_mentions": UPSERT_SCORED_MENTIONS,
    "latest_post_snapshots": LATEST_POST_SNAPSHOTS,
    "latest_comment_snapshots": LATEST_COMMENT_SNAPSHOTS,
    "forum_utc_days": FORUM_UTC_DAYS,
    "relevance_filter": RELEVANCE_FILTER,
    "clean_forum_text": CLEAN_FORUM_TEXT,
    "thread_expand": THREAD_EXPAND,
    "top_posts_per_community": TOP_POSTS_PER_COMMUNITY,
    "keyword_search_posts": KEYWORD_SEARCH_POSTS,
    "collect_forum_mentions": COLLECT_FORUM_MENTIONS,
    "running_ingest_count": RUNNING_INGEST_COUNT,
    "collection_status": COLLECTION_STATUS,
    "community_sentiment": COMMUNITY_SENTIMENT,
    "thread_sentiment": THREAD_SENTIMENT,
    "author_activity": AUTHOR_ACTIVITY,
    "author_activity_sessions": AUTHOR_ACTIVITY_SESSIONS,
    "comment_thread_depth": COMMENT_THREAD_DEPTH,
    "label_distribution": LABEL_DISTRIBUTION,
    "clean_training_text": CLEAN_TRAINING_TEXT,
    "index_labels": INDEX_LABELS,
    "confusion_matrix_fixed": CONFUSION_MATRIX_FIXED,
    "evaluate_fixed_model": EVALUATE_FIXED_MODEL,
    "product_share_of_voice": PRODUCT_SHARE_OF_VOICE,
    "author_sentiment_profile": AUTHOR_SENTIMENT_PROFILE,
    "thread_sentiment_by_day": THREAD_SENTIMENT_BY_DAY,
    "product_mention_velocity": PRODUCT_MENTION_VELOCITY,
    "cross_community_authors": CROSS_COMMUNITY_AUTHORS,
    "tokenize_text": TOKENIZE_TEXT,
    "remove_stop_words": REMOVE_STOP_WORDS,
    "fit_vocabulary": FIT_VOCABULARY,
    "top_terms_per_class": TOP_TERMS_PER_CLASS,
    "prepare_training_sets": PREPARE_TRAINING_SETS,
    "predict_sentiment_margins": PREDICT_SENTIMENT_MARGINS,
    "windowed_sentiment_counts": WINDOWED_SENTIMENT_COUNTS,
    "stream_score_tweets": SCORE_TWEET_TOPIC,
    "stream_score_forum": SCORE_FORUM_TOPIC,
    "stream_sentiment_report": PRODUCT_SENTIMENT_REPORT,
    "comment_subtree_sizes": COMMENT_SUBTREE_SIZES,
    "author_influence": AUTHOR_INFLUENCE,
    "forum_csv_export": FORUM_CSV_EXPORT,
    "publish_forum_mentions": PUBLISH_FORUM_MENTIONS,
    "backfill_tweet_topic": BACKFILL_TWEET_TOPIC,
    "labelled_csv_scan": LABELLED_CSV_SCAN,
    "headered_csv_roundtrip": HEADERED_CSV_ROUNDTRIP,
    "persist_cleaning_stage": PERSIST_CLEANING_STAGE,
    "approx_top_terms": APPROX_TOP_TERMS,
    "validate_topic_messages": VALIDATE_TOPIC_MESSAGES,
    "product_audience_overlap": PRODUCT_AUDIENCE_OVERLAP,
    "product_complaint_terms": PRODUCT_COMPLAINT_TERMS,
    "vocabulary_coverage": VOCABULARY_COVERAGE,
    "recover_misread_tweets": RECOVER_MISREAD_TWEETS,
    "unanswered_complaints": UNANSWERED_COMPLAINTS,
    "watch_request_report": WATCH_REQUEST_REPORT,
    "opinion_changes": OPINION_CHANGES,
}


def oracle_queries() -> dict[str, str]:
    return dict(REFERENCE_SQL)
