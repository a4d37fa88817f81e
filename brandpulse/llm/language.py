"""Language identification by compression.

Every language has a dictionary of raw sample text. A document is compressed once
with each, piece by piece; the language whose dictionary leaves the fewest bytes wins. Where the
best two are too close to call, the document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from brandpulse.llm.common import documents, id_remainder

# At most so many labelled texts of each language make its dictionary, of at most so many characters each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 500
LEVEL = 3
# A lead of less than this share of the compressed size is no decision. Of texts in a learned
# language under one in a thousand is so close, of texts that mix two languages one in ten.
MIN_LEAD = 0.01
# Texts are compressed in pieces of so many bytes. A longer piece would mostly repeat itself, and the
# dictionaries would count for less the longer a text is.
PIECE = 2000
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def plain(text: str) -> bytes:
    """What is compared: letters in lower case, everything else one space."""
    return _NOT_LETTERS.sub(" ", text).lower().encode()


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for every value of ``lang``, from a bounded sample of ``text``.

    The sample takes the texts with the smallest hashes, so it is the same on
    every run. Texts that begin alike count once, however many copies there are. Null languages and texts teach nothing.
    """
    first = W.partitionBy("lang").orderBy("rank", "sample")
    rows = (labelled.where("lang is not null and text is not null")
            .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("sample")).distinct()
            .withColumn("rank", F.xxhash64("sample")).withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_TEXTS)
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("n", "sample"))).alias("samples")).collect())
    return {r.lang: b" ".join(plain(s.sample) for s in r.samples) for r in rows}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_lead: float = MIN_LEAD) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    ``lang_pred`` is ``und`` (score 0) where the text is null or has no letter, or
    nothing was learned. ``score`` grows with the lead over the second language.
    ``rejected`` marks those and every document whose lead is nothing or under ``min_lead``
    of the best size; equal sizes go to the first language by name. Columns of these three
    names in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(dictionaries.items()))

    @F.arrow_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def told(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, packers = [], []
        for name, sample in shared.value:
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            names.append(name)
            packers.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        for column in texts:
            out = []
            for text in column.to_pylist():
                body = plain(text or "")
                if not names or not _LETTER.search(text or ""):
                    out.append((UNKNOWN, 0.0, True))
                    continue
                pieces = [body[i:i + PIECE] for i in range(0, len(body), PIECE)]
                sizes = np.array([sum(len(p.compress(piece)) for piece in pieces) for p in packers])
                best = int(sizes.argmin())
                lead = int(np.delete(sizes, best).min() - sizes[best]) if len(sizes) > 1 else len(body)
                out.append((names[best], 1 - 1 / (len(sizes) * 2.0 ** min(lead / 4, 50)),
                            lead == 0 or lead < min_lead * int(sizes[best])))
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()),
                                                (pa.string(), pa.float64(), pa.bool_()))],
                ["lang_pred", "score", "rejected"])

    docs = docs.drop("lang_pred", "score", "rejected")
    return docs.withColumn("_told", told("text")).select(*docs.columns, "_told.*")


def held_out() -> Column:
    """Documents kept out of learning: a quarter, by a hash of their id."""
    return id_remainder(4) == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter never served as a sample."""
    docs = documents(spark, tables)
    known = learn(docs.where(~held_out()))
    return identify(docs.select(F.col("doc_id").cast("long"), "text", held_out().alias("held_out")), known).drop("text")
