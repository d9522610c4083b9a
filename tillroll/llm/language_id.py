"""Language identification by compression.

Each language has a dictionary of its own text.  A text is compressed with
every dictionary; the language whose dictionary gives the smallest result wins.
The difference in bits is the log likelihood ratio of two languages, which
gives the score.  A narrow margin means that no language fits well, and the
prediction is marked as not accepted.

A text that is null or has no letter is ``und`` with score 0, not accepted.
Equal sizes go to the language that sorts first.  Each row is judged on its own.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Bounds of what is learned from: documents a language, and characters of each.
SAMPLE_DOCUMENTS = 128
EXCERPT_CHARACTERS = 1024
# Long texts are compressed piece by piece, so that each piece leans on the dictionary.
PIECE_BYTES = 2048
# The winner must be smaller than the next language by this share.
MIN_MARGIN = 0.002
# Short matches matter: word endings tell languages apart.
_SETTINGS = dict(strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=4, window_log=18, hash_log=17,
                 chain_log=17, write_content_size=False, write_dict_id=False)



def learn_dictionaries(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                       excerpt: int = EXCERPT_CHARACTERS) -> dict[str, bytes]:
    """A dictionary per language: excerpts of ``documents`` of its texts, picked by a hash of their id.

    Another hash picks the place of the excerpt in the whole text, so that a
    header which many texts share does not fill the dictionary.  ``labelled`` has
    doc_id, text and lang; rows with a null lang or text are left out.  The ids are picked from two narrow columns, so that only the
    picked texts are gathered.
    """
    usable = labelled.where("lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labelled.where("lang is not null").select("lang", "doc_id")
           .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= documents)
           .select("doc_id").distinct())
    places = F.greatest(F.length("text") - excerpt, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.lit("excerpt"), "doc_id"), places) + 1).cast("int")
    rows = (usable.join(F.broadcast(ids), "doc_id", "left_semi")
            .select("lang", F.lower(F.substring("text", start, excerpt)).alias("text")).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows):
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(found).encode() for lang, found in texts.items()}


def _identifier(dictionaries: dict[str, bytes], min_margin: float):
    languages = sorted(dictionaries)
    compressors: list[zstandard.ZstdCompressor] = []

    def sizes(text: bytes) -> np.ndarray:
        if not compressors:
            for lang in languages:
                own = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
                own.precompute_compress(compression_params=settings)
                compressors.append(zstandard.ZstdCompressor(dict_data=own, compression_params=settings))
        pieces = [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], float)

    def identify(texts: pa.Array) -> pa.Array:
        found, scores, accepted = [], [], []
        for value in texts:
            text = value.as_py()
            if not languages or text is None or not any(map(str.isalpha, text)):
                found.append(UNKNOWN), scores.append(0.0), accepted.append(False)
                continue
            size = sizes(text.lower().encode())
            best = int(size.argmin())
            others = np.delete(size, best)
            found.append(languages[best])
            scores.append(float(1 / np.exp2(np.maximum(8 * (size[best] - size), -1000)).sum()))
            accepted.append(bool(not len(others) or others.min() - size[best] >= min_margin * size[best]))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(accepted, pa.bool_())], names=["lang", "score", "accepted"])

    return identify


def identify_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct of the text's language, a score from 0 to 1, and whether the margin is wide enough."""
    return F.arrow_udf(_identifier(dictionaries, min_margin), "struct<lang:string,score:double,accepted:boolean>")(text)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The documents whose language is recognised, with all their columns."""
    own = "_language_of_text"
    return (docs.withColumn(own, identify_language(F.col("text"), dictionaries, min_margin))
            .where(F.col(own)["accepted"]).drop(own))
