"""Strings that several documents share, found without comparing documents in pairs.

A *window* is a run of ``window`` symbols (bytes or words) of one document. Of
the short grams inside a window, the one with the smallest hash is its *seed*.
The seed depends on the window's content alone, so equal windows have equal
seeds wherever they occur, and neighbouring windows mostly share one: there is
about one seed for every ``(window - gram) / 2`` positions.

The *stretch* of a seed is the text its windows cover.

1. ``stretch_rows``: every document lists its seeds, with a hash of each stretch.
2. ``judged``: a seed that no other document has is gone. A stretch that an earlier
   document has as well repeats as a whole. What is left are stretches that lie at
   the edge of a repeated string, or merely share the seed.
3. ``passages``: only the text of these is shuffled, once, by seed, and compared
   with other stretches of the seed, in order of the document.

No pair of documents is ever formed. Texts travel by ``doc_id`` once; both joins
that need them read the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from brandpulse.llm.common import NO_ID, groups_by_size, order_key

# Small enough for the arrays to stay in a core's cache.
SYMBOLS_AT_ONCE = 1 << 16


SPAN = ["doc", "version", "start", "end", "source"]


@dataclass(frozen=True)
class Repeat:
    """What counts as a repeated string.

    ``symbols`` turns texts (UTF-8) into one array of 64-bit symbols, the number
    of symbols of each text, and a function that cuts symbols [a, b) of text i
    out of it as bytes.
    """

    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, Callable[[int, int, int], bytes]]]
    window: int = 50
    gram: int = 16


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` symbols from each position on."""
    n = max(0, len(symbols) - size + 1)
    if not n:
        return np.zeros(0, np.uint64)
    part, width, done, out = symbols, 1, 0, None
    multiplier = 0x9E3779B97F4A7C15
    left = size
    while left:
        if left & 1:
            tail = part[done:done + n]
            out = tail.copy() if out is None else out * np.uint64(multiplier) + tail
            done += width
        left >>= 1
        if left:
            multiplier = (multiplier * 0xD1342543DE82EF95 + 2) & 0xFFFFFFFFFFFFFFFF | 1
            part = part[:-width] * np.uint64(multiplier) + part[width:]
            width *= 2
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``size`` values from each position on."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def stretches(symbols: np.ndarray, lengths: np.ndarray, window: int, gram: int):
    """Every seed with its stretch: hash, first symbol, end, document (a position in ``lengths``)
    and a 40-bit hash of the stretch.

    Seeds have 48 bits, at the upper end of the number: so the zeros of a row lie together and the
    shuffle packs them.
    """
    n = len(symbols) - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, none
    grams = gram_hashes(symbols, gram) | np.uint64(1)
    span = window - gram + 1
    smallest = np.zeros(n + 2 * (span - 1), np.uint64)
    inside = smallest[span - 1:span - 1 + n]
    inside[:] = _sliding(np.minimum, grams, span)
    ends = np.cumsum(lengths)
    for end in ends[:-1].tolist():
        inside[max(0, end - window + 1):end] = 0  # these windows reach into the next document
    at = np.nonzero(_sliding(np.maximum, smallest, span) == grams)[0]
    value = grams[at]
    first, last = np.full(len(at), -1), np.full(len(at), -1)
    for back in range(span):
        serves = smallest[at + (span - 1 - back)] == value
        first = np.where(serves, at - back, first)
        last = np.where(serves & (last < 0), at - back, last)
    # The first and the last window overlap or touch, so the two stand for the whole stretch.
    windows = gram_hashes(symbols, window)
    mixed = (windows[first] * np.uint64(0x9E3779B97F4A7C15) + windows[last]) * np.uint64(0xD6E8FEB86659FD93)
    print40 = ((mixed >> np.uint64(24)).view(np.int64) + last - first) & (1 << 40) - 1
    return value & ~np.uint64(0xFFFF), first, last + window, np.searchsorted(ends, at, side="right"), print40


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    for a, b in groups_by_size([len(t) for t in texts], SYMBOLS_AT_ONCE):
        yield a, texts[a:b]


def _utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def stretch_rows(docs: DataFrame, repeat: Repeat) -> DataFrame:
    """``seed, stretch, doc``: the distinct stretches of every document. ``docs`` has ``doc, text``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for a, texts in _blocks(_utf8(batch.column("text"))):
                symbols, lengths, _ = repeat.symbols(texts)
                seed, _, _, owner, stretch = stretches(symbols, lengths, repeat.window, repeat.gram)
                _, new = np.unique(_named(seed, stretch) ^ _spread(owner), return_index=True)
                new.sort()  # rows of one document together compress best
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed[new].view(np.int64)), pa.array(stretch[new]), pa.array(ids[a + owner[new]])],
                    ["seed", "stretch", "doc"])

    return docs.select("doc", "text").mapInArrow(listed, "seed long, stretch long, doc long")


def judged(rows: DataFrame) -> DataFrame:
    """``doc, whole, open``: names of a document's stretches that repeat an earlier document's
    as a whole, and of those whose text must be compared."""
    seed, stretch = W.partitionBy("seed"), W.partitionBy("seed", "stretch")
    name = F.col("seed").bitwiseXOR(F.col("stretch"))
    whole = F.col("first") < F.col("doc")
    return (rows.repartition("seed").withColumn("first", F.min("doc").over(stretch))
            .withColumn("least", F.min("stretch").over(seed)).withColumn("most", F.max("stretch").over(seed))
            .where(whole | (F.col("least") < F.col("most")))
            .groupBy("doc").agg(F.collect_list(F.when(whole, name)).alias("whole"),
                                F.collect_list(F.when(~whole, name)).alias("open")))


def passages(docs: DataFrame, judgement: DataFrame, repeat: Repeat) -> DataFrame:
    """``seed, doc, version, start, end, passage``: the open stretches of every document with their text.

    Places count symbols. Whole repeats come joined, without a passage and under
    their document's number instead of a seed. ``rest`` isn't used, but the caller
    joins the same columns later and so reads what was shuffled here.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, version = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "version"))
            for a, texts in _blocks(_utf8(batch.column("text"))):
                whole, opened = (_listed(batch.column(c).slice(a, len(texts))) for c in ("whole", "open"))
                if not len(whole) and not len(opened):
                    continue
                symbols, lengths, piece = repeat.symbols(texts)
                seed, first, end, owner, stretch = stretches(symbols, lengths, repeat.window, repeat.gram)
                begins = np.cumsum(lengths) - lengths
                key = _named(seed, stretch) ^ _spread(owner)
                settled, asked = np.isin(key, whole), np.nonzero(np.isin(key, opened))[0]
                start, stop = merged(first[settled], end[settled], touching=False)
                who = np.searchsorted(begins + lengths, start, side="right")
                doc = owner[asked]
                places = np.concatenate([who, doc])
                start = np.concatenate([start, first[asked]]) - begins[places]
                stop = np.concatenate([stop, end[asked]]) - begins[places]
                text = [None] * len(who) + [piece(*x) for x in zip(
                    doc.tolist(), start[len(who):].tolist(), stop[len(who):].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids[a + who], seed[asked].view(np.int64)])), pa.array(ids[a + places]),
                    pa.array(version[a + places]), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                    pa.array(text, pa.binary())], ["seed", "doc", "version", "start", "end", "passage"])

    return (docs.join(judgement, "doc", "left").select("doc", "version", "text", "rest", "whole", "open")
            .mapInArrow(cut, "seed long, doc long, version int, start int, end int, passage binary"))


def _named(seed: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    return seed ^ stretch.view(np.uint64)


def _spread(owner: np.ndarray) -> np.ndarray:
    return owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _listed(names: pa.Array) -> np.ndarray:
    """The names in a column of lists, each marked with its row."""
    counts = names.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return (names.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            ^ _spread(np.repeat(np.arange(len(counts)), counts)))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc, version, text, rest``: the id, never null; a number that tells apart different
    texts stored under one id; and all columns but the text."""
    return docs.select(order_key().alias("doc"), F.coalesce(F.hash("text"), F.lit(0)).alias("version"), "text",
                       F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def repeated_spans(docs: DataFrame, repeat: Repeat) -> DataFrame:
    """``doc, spans``: where windows start that a document with a smaller id has too.

    ``docs`` comes from ``keyed``. Every span has the ``version`` of its text, its
    ``start`` and ``end`` in symbols, and ``source``, the first document that has the
    string, or ``NO_ID`` where stretches from several may have been joined.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = EarlierWindows(repeat)
        for batch in batches:
            known = batch.filter(batch.column("passage").is_null())
            if known.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*(known.column(c) for c in SPAN[:4]), pa.array(np.full(known.num_rows, NO_ID))], SPAN)
            batch = batch.filter(batch.column("passage").is_valid())
            if not batch.num_rows:
                continue
            seed, doc, version, start = (batch.column(c).to_numpy(zero_copy_only=False)
                                         for c in ("seed", "doc", "version", "start"))
            row, offset, source = earlier.look_up(seed, doc, batch.column("passage").to_pylist())
            if not len(row):
                continue
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1) | (source[1:] != source[:-1])
            first = np.nonzero(new)[0]
            last = np.append(first[1:] - 1, len(row) - 1)
            row, source = row[first], source[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array(version[row]),
                 pa.array((start[row] + offset[first]).astype(np.int32)),
                 pa.array((start[row] + offset[last] + repeat.window).astype(np.int32)), pa.array(source)], SPAN)

    found = (passages(docs, judged(stretch_rows(docs, repeat)), repeat)
             .repartition("seed").sortWithinPartitions("seed", "doc")
             .mapInArrow(settle, "doc long, version int, start int, end int, source long"))
    # By document alone, as in passages(): the join that follows then reads the texts shuffled there.
    return found.groupBy("doc").agg(F.collect_list(F.struct("version", "start", "end", "source")).alias("spans"))


def own_spans(column: pa.Array, versions: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and source of the spans found for one row of the joined documents."""
    found = column[row].values
    if found is None:
        return (np.zeros(0, np.int64),) * 3
    version, *rest = (found.field(c).to_numpy(zero_copy_only=False) for c in ("version", "start", "end", "source"))
    mine = version == versions[row].as_py()
    return tuple(x[mine] for x in rest)


class EarlierWindows:
    """For the passages of one seed after another: which windows an earlier document has.

    Keeps, for the current seed only, the hash of every window seen and the
    first document that has it.
    """

    def __init__(self, repeat: Repeat):
        self.repeat = repeat
        self.seed, self.hashes, self.docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def look_up(self, seed: np.ndarray, doc: np.ndarray, texts: list[bytes]):
        """Row, offset in its passage and first document of each window that repeats."""
        symbols, lengths, _ = self.repeat.symbols(texts)
        n = max(0, len(symbols) - self.repeat.window + 1)
        row = np.repeat(np.arange(len(texts)), lengths)[:n]
        ends = np.cumsum(lengths)
        inside = np.nonzero(np.arange(n) + self.repeat.window <= ends[row])[0]
        row, offset = row[inside], inside - (ends - lengths)[row[inside]]
        hashes = gram_hashes(symbols, self.repeat.window)[inside]
        known = self.hashes if self.seed == seed[0] else self.hashes[:0]
        known_docs = self.docs[:len(known)]
        all_docs = np.concatenate([known_docs, doc[row]])
        unique, at, inverse = np.unique(np.concatenate([known, hashes]), return_index=True, return_inverse=True)
        source = all_docs[at][inverse[len(known):]]
        keep = np.nonzero(source < doc[row])[0]
        # The last seed may go on in the next batch.
        self.seed = seed[-1]
        owner_seed = np.concatenate([np.full(len(known), seed[0]), seed[row]])
        last = owner_seed[at] == self.seed
        self.hashes, self.docs = unique[last], all_docs[at][last]
        return row[keep], offset[keep], source[keep]


def merged(starts: np.ndarray, ends: np.ndarray, touching: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping intervals joined, and touching ones unless told otherwise, in ascending order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1] if touching else starts[1:] >= reach[:-1]
    return starts[new], reach[np.append(np.nonzero(new)[0][1:] - 1, len(starts) - 1)]
