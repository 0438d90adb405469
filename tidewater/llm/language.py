"""Language identification by compression.

Each language gets a Zstandard dictionary that is simply a piece of its own text.
A text is compressed with every dictionary in turn and belongs to the language
whose dictionary makes it smallest; when the runner-up comes close the answer is
marked as unreliable.  Texts are compressed in blocks, all of them, because the
dictionary stops helping once a long text has become its own dictionary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import text_arrays as ta
from tidewater.llm.store import read_table
from tidewater.llm.toxicity import is_held_out

DICTIONARY_BYTES = 32 * 1024   # text kept per language
SAMPLE_TEXTS = 200             # about so many texts per language supply it
SAMPLE_CHARACTERS = 1000       # and each gives at most so many characters
BLOCK_BYTES = 2048
LEVEL = 6
NARROW = 0.01                  # a runner-up within this share of the size is too close

_PLAIN = np.full(256, ord(" "), np.uint8)
_PLAIN[128:] = np.arange(128, 256)
for _letter in range(26):
    _PLAIN[[ord("A") + _letter, ord("a") + _letter]] = ord("a") + _letter


def _plain_texts(batch: pa.RecordBatch, column: str = "text"):
    """Each text as lower-case letters with single spaces for everything between them."""
    for chunk in ta.text_chunks(batch, column):
        data, offsets = ta.text_bytes(chunk.column(column))
        plain = _PLAIN[data]
        keep = np.ones(len(plain), bool)
        keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
        places = np.concatenate([[0], np.cumsum(keep)])[offsets].tolist()
        plain = plain[keep].tobytes()
        for start, end in zip(places[:-1], places[1:], strict=True):
            yield plain[start:end].strip()


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A text dictionary per language, the most frequent language first.

    ``docs`` needs doc_id, text and lang; rows without text or lang are ignored.
    Texts are drawn by a hash of their id, at most about SAMPLE_TEXTS a language,
    so what is collected does not grow with the corpus.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    spare = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0))
    place = F.lit(1) + F.pmod(F.xxhash64("doc_id", F.lit("place")), spare + 1)
    pieces = (known.join(F.broadcast(sizes), "lang").where(draw * F.col("texts") < SAMPLE_TEXTS)
              .select("lang", "texts", draw.alias("draw"),
                      F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text")))
    found: dict[str, list] = {}
    for row in sorted(pieces.collect(), key=lambda r: (-r.texts, r.lang, r.draw)):
        found.setdefault(row.lang, []).append(row.text)
    return {lang: b" ".join(_plain_texts(pa.RecordBatch.from_pydict({"text": texts})))
            [:DICTIONARY_BYTES] for lang, texts in found.items()}


def _classify(dictionaries: dict[str, bytes]):
    def run(batches):
        languages = list(dictionaries)
        compressors = []
        for content in dictionaries.values():
            trained = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False))
        for batch in batches:
            best, margins = [], []
            for text in _plain_texts(batch):
                blocks = [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
                sizes = [sum(len(c.compress(block)) for block in blocks) for c in compressors]
                order = sorted(range(len(sizes)), key=sizes.__getitem__)
                best.append(languages[order[0]])
                margins.append(1 - sizes[order[0]] / sizes[order[1]]
                               if len(sizes) > 1 and sizes[order[1]] else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lettered"), pa.array(best, pa.string()),
                 pa.array(margins, pa.float64())], names=["doc_id", "lettered", "best", "margin"])
    return run


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score and reliable.

    ``score`` rises from 0 to 1 with the margin over the runner-up; ``reliable``
    is false where that margin is narrow.  On equal sizes the language that comes
    first in ``dictionaries`` wins.  Null texts and texts without a letter are
    ``und`` with score 0, as is every text when there are no dictionaries.
    Columns of ``docs`` other than doc_id and text are ignored.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", lettered.alias("lettered"))
    if dictionaries:
        rows = rows.mapInArrow(_classify(dictionaries),
                               f"doc_id {dict(docs.dtypes)['doc_id']}, lettered boolean, "
                               "best string, margin double")
    else:
        rows = rows.select("doc_id", F.lit(False).alias("lettered"), F.lit("und").alias("best"),
                           F.lit(0.0).alias("margin"))
    margin = F.when(F.col("lettered"), F.col("margin")).otherwise(0.0)
    return rows.select(
        "doc_id", F.when(F.col("lettered"), F.col("best")).otherwise("und").alias("lang_pred"),
        (1 - F.exp(-margin / (2 * NARROW))).alias("score"), (margin >= NARROW).alias("reliable"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of ``documents``, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(docs.where(~is_held_out(3, 1)))
    found = identify_language(docs, dictionaries)
    return found.select("doc_id", is_held_out(3, 1).alias("held_out"), "lang_pred", "score",
                        "reliable")
