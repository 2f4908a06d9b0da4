"""Language identification by compression.

Each language has a raw-content zstandard dictionary of sample text. A text is compressed
with every dictionary in turn; the language whose dictionary makes it smallest is its
language, since text like the sample costs few bytes. A text that two dictionaries compress
almost equally well has no clear language and is rejected. Case, digits and marks say little
about a language and are left out on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Longer texts are compressed in equal parts of at most so many bytes: a dictionary only helps
#: near the start, before the text resembles itself more.
PART_BYTES = 1 << 15


def _letters():
    """A function that leaves a text's words in lower case."""
    other = regex.compile(r"[^\p{L}]+")
    return lambda text: other.sub(" ", text.lower()).strip().encode()


def _parts(content: bytes) -> list[bytes]:
    length = -(-len(content) // -(-len(content) // PART_BYTES))
    return [content[at : at + length] for at in range(0, len(content), length)]


def learn_dictionaries(labelled: DataFrame, texts: int = 200, characters: int = 1000) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from labelled ``text``.

    For each language the sample is bounded: the first ``characters`` of documents, at most
    ``texts`` different ones, drawn by a hash. However many documents begin alike, they count
    as one. Rows without lang or text are ignored. The language with most labelled documents
    comes first.
    """
    labelled = labelled.where("lang is not null and text is not null")
    rows = labelled.select("lang", F.substring("text", 1, characters).alias("text")).withColumn("draw", F.xxhash64("text"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = rows.select("lang", "draw").distinct().withColumn("n", order).where(F.col("n") <= texts)
    sample = rows.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "n").agg(F.min("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").toLocalIterator()
    return {row["lang"]: b" ".join(map(_letters(), samples[row["lang"]])) for row in common}


def language_of(dictionaries: dict[str, bytes], margin: float = 0.002, level: int = 3):
    """A function of a text column: a struct of lang_pred, score and rejected.

    The score starts at 0, is 0.5 where the second-best dictionary needs ``margin`` more bytes
    than the best, and nears 1 where it needs far more; below 0.5 a text is rejected. A text
    that is null or has no letter is ``und`` and rejected, as is every text when there is no
    dictionary. Equal sizes go to the language that comes first in ``dictionaries``. A text's
    length does not make it less clear.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, names, compressors = _letters(), list(dictionaries), []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False).compress)
        for texts in batches:
            found = []
            for text in texts:
                content = letters(text or "")
                if not names or not content:
                    found.append((UNDETERMINED, 0.0, True))
                    continue
                parts = _parts(content)
                sizes = np.array([sum(map(len, map(compress, parts))) for compress in compressors])
                best = int(sizes.argmin())
                gain = float(np.delete(sizes, best).min(initial=2 * sizes[best])) / sizes[best] - 1
                found.append((names[best], gain / (gain + margin), gain < margin))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return run


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], **options) -> DataFrame:
    """Predict the language of each whole text; see :func:`language_of`.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, lang_pred, score and rejected.
    """
    return docs.select("doc_id", language_of(dictionaries, **options)("text").alias("found")).select("doc_id", "found.*")
