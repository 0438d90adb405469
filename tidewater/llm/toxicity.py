"""Toxic passages by maximum-scoring segments over word log-odds.

Words get the log-odds of occurring in toxic rather than clean labelled texts,
shrunk by a Dirichlet prior that follows the words' overall frequency.  Minus a
small drift these are scores whose sum falls in clean text, so a run of words
with a high sum is a toxic passage.  One linear scan finds every such maximal
run.  How often clean text reaches a sum by chance is measured on labelled texts and goes
on by an extreme-value law beyond them; against that, short and long texts compare.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import text_arrays as ta
from tidewater.llm.named_documents import join_named, out_of_the_way
from tidewater.llm.store import read_table, stored

FEATURES = 1 << 18          # word hash classes; bounds the model at 1 MB
PRIOR_WORDS = 20_000.0      # weight of the Dirichlet prior, in words
LEAST_DEVIATIONS = 4.0      # log-odds nearer to zero than this many deviations count as zero
LABELS_PER_CLASS = 10_000   # at most this many labelled texts of each class are learned from
SUM_STEP = 0.25             # width of the classes in which passages of clean texts are counted
SUM_CLASSES = 400
LEAST_PASSAGES = 20         # rarer sums are judged by the extreme-value law
UNEVENNESS = 2.0            # clean texts may have this many times the usual number of passages
SIGNIFICANT = 0.05          # expected chance passages of a text at which a passage counts

_LOWER = ta.lower_ascii()
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1),
       *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores and the two calibrations; its size does not depend on the corpus."""

    scores: np.ndarray      # float32 per word class, drift included
    decay: float            # of the chance that clean text exceeds a sum
    rarity: np.ndarray      # minus the log of clean passages per word that reach each sum class
    slope: float = 1.0      # of the final probability in the evidence
    offset: float = 0.0

    def surprise(self, sums: np.ndarray, words: int) -> np.ndarray:
        """Minus the log of the passages that clean text of so many words has at each sum."""
        classes = np.arange(len(self.rarity)) * SUM_STEP
        return np.interp(self.decay * sums, classes, self.rarity) - math.log(words)

    def evidence(self, sums: np.ndarray, words: int) -> float:
        """Joint surprise of a text's best passages, given how many words it has.

        However many are best counts: those that are more than chance gives add up, and
        an ordinary number of passages adds nothing, so length alone is no evidence.
        """
        if not words:
            return 0.0
        best = np.sort(sums)[::-1] if len(sums) else np.zeros(1)
        ranks = np.arange(1, len(best) + 1)
        joint = np.cumsum(self.surprise(best, words) + np.log(ranks / UNEVENNESS))
        return float(np.clip(joint.max(), -30, 60))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal runs of positive sum as (start, end, sum), in linear time.

    They are disjoint; no run can be extended or shortened for a higher sum.
    """
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    runs: list[list] = []    # start, end, sum before, sum after, previous run that starts lower
    for at in np.flatnonzero(scores > 0).tolist():
        run = [at, at + 1, total[at], total[at + 1], -1]
        below = len(runs) - 1
        while True:
            while below >= 0 and runs[below][2] >= run[2]:
                below = runs[below][4]
            if below < 0 or runs[below][3] >= run[3]:
                break
            run[0], run[2] = runs[below][0], runs[below][2]
            next_below = runs[below][4]
            del runs[below:]
            below = next_below
        run[4] = below
        runs.append(run)
    return [(start, end, after - before) for start, end, before, after, _ in runs]


def _word_classes(chunk: pa.RecordBatch) -> tuple[ta.Words, np.ndarray]:
    words = ta.find_words(*ta.text_bytes(chunk.column("text")), _WORD, _LOWER)
    return words, (words.hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def _with_copy_key(batches):
    """Add to each labelled text its smallest three-word hash, which near copies mostly share."""
    for batch in batches:
        for chunk in ta.text_chunks(batch, "text"):
            words, _ = _word_classes(chunk)
            grams = np.append(ta.gram_hashes(words.hashes, 3), np.zeros(3, np.uint64))
            keys = [grams[start:max(end - 2, start + 1)].min() if end > start else 0
                    for start, end in zip(words.rows[:-1], words.rows[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("text"), chunk.column("toxic"), ta.as_longs(np.array(keys, np.uint64))],
                names=["text", "toxic", "copy_key"])


def _count_words(batches):
    """Toxic and clean texts that hold each word class, summed within the task."""
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for chunk in ta.text_chunks(batch, "text"):
            words, classes = _word_classes(chunk)
            text = np.repeat(np.arange(chunk.num_rows), np.diff(words.rows))
            text, classes = np.divmod(np.unique(text * FEATURES + classes), FEATURES)
            toxic = chunk.column("toxic").to_numpy(zero_copy_only=False)[text]
            for label in (0, 1):
                counts[label] += np.bincount(classes[toxic == label], minlength=FEATURES)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]),
                                      pa.array(counts[1, used])], names=["word", "clean", "toxic"])


def _texts(chunk: pa.RecordBatch, model: ToxicityModel):
    """For each text: word count, maximal segments, evidence and its word table offset."""
    words, classes = _word_classes(chunk)
    scores = model.scores[classes]
    hot = np.concatenate([[0], np.cumsum(scores > 0)])
    for start, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True):
        segments = maximal_segments(scores[start:end]) if hot[end] > hot[start] else []
        sums = np.array([s[2] for s in segments])
        yield words, start, end - start, segments, model.evidence(sums, end - start)


def _train_rows(model: ToxicityModel):
    def run(batches):
        for batch in batches:
            for chunk in ta.text_chunks(batch, "text"):
                evidence = np.array([found[-1] for found in _texts(chunk, model)], np.float64)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("toxic").cast(pa.int32()), pa.array(evidence)],
                    names=["toxic", "evidence"])
    return run


def _count_passages(model: ToxicityModel):
    """Passages per sum class, and words, of the texts of a task."""
    def run(batches):
        passages, words = np.zeros(SUM_CLASSES, np.int64), 0
        for batch in batches:
            for chunk in ta.text_chunks(batch, "text"):
                for _, _, n, segments, _ in _texts(chunk, model):
                    at = model.decay * np.array([s[2] for s in segments]) / SUM_STEP
                    passages += np.bincount(np.minimum(at.astype(int), SUM_CLASSES - 1),
                                            minlength=SUM_CLASSES)
                    words += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, SUM_CLASSES)), pa.array(np.append(words, passages))],
            names=["sum_class", "number"])
    return run


def _rarity(passages: np.ndarray, words: int) -> np.ndarray:
    """Minus the log of passages per word that reach each class.

    Where fewer than LEAST_PASSAGES were seen, their number falls by the extreme-value law:
    as the exponential of the sum, which the decay scales to one.
    """
    reaching = np.cumsum(passages[::-1])[::-1]
    known = max(int(np.count_nonzero(reaching >= LEAST_PASSAGES)), 1)
    rarity = np.log(max(words, 1)) - np.log(np.maximum(reaching[:known], 1))
    beyond = np.arange(1, len(passages) - known + 1) * SUM_STEP
    return np.concatenate([rarity, rarity[-1] + beyond])


def _word_scores(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Dirichlet-shrunk log-odds per word class, less the drift."""
    both = clean + toxic
    prior = PRIOR_WORDS * (both + 0.01) / (both + 0.01).sum()
    odds, spread = 0.0, 0.0
    for counts, sign in ((toxic, 1), (clean, -1)):
        seen = counts + prior
        odds = odds + sign * np.log(seen / (counts.sum() + PRIOR_WORDS - seen))
        spread = spread + 1 / seen
    odds = np.where((np.abs(odds) >= LEAST_DEVIATIONS * np.sqrt(spread)) & (both > 0), odds, 0.0)
    mean = [float(odds @ counts) / max(counts.sum(), 1) for counts in (clean, toxic)]
    return (odds - max(sum(mean) / 2, mean[0] + 0.01)).astype(np.float32)


def _decay(scores: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of E[exp(root * score)] = 1 over clean words."""
    share = clean / max(clean.sum(), 1)
    low, high = 1e-4, 1.0
    used = share > 0
    growth = lambda x: float(share[used] @ np.exp(np.minimum(x * scores[used], 600))) - 1
    while growth(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if growth(middle) < 0 else (low, middle)
    return high


def _logistic(evidence: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton steps."""
    x = np.stack([evidence, np.ones_like(evidence)], axis=1)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (label - p)) - 0.01 * fit
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fit += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(fit[0]), 1e-3), float(fit[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 per_class: int = LABELS_PER_CLASS) -> ToxicityModel:
    """Learn a model from the labelled texts (``labels``: doc_id, toxic 0 or 1).

    At most ``per_class`` texts of each label are used, drawn by a hash of their
    id, so the learned table and its broadcast stay small on any corpus; of near
    copies mostly one is learned from.  A word counts once per text.  Labels
    other than 0 and 1 are ignored.  Without labelled texts of both kinds every
    text gets the share of toxic labels as its score.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        share = counts.get(1, 0) / max(sum(counts.values()), 1)
        offset = math.log((share + 1e-3) / (1 - share + 1e-3))
        return ToxicityModel(np.full(FEATURES, -1, np.float32), 1.0, np.zeros(1), 0.0, offset)
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(per_class) for label in (0, 1)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]).dropDuplicates(["doc_id"]))
    texts = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
                   .mapInArrow(_with_copy_key, "text string, toxic int, copy_key long")
                   .groupBy("copy_key")
                   .agg(F.min(F.struct(F.xxhash64("text").alias("draw"), "text", "toxic")).alias("one"))
                   .select("one.text", "one.toxic"), "labelled-texts")
    table = np.zeros((2, FEATURES))
    for row in (texts.mapInArrow(_count_words, "word long, clean long, toxic long")
                .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                .toLocalIterator()):
        table[:, row.word] = row.clean, row.toxic
    scores = _word_scores(table[0], table[1])
    decay = _decay(scores, table[0])

    seen = np.zeros(SUM_CLASSES + 1, np.int64)       # the first place holds the words
    for row in (texts.where("toxic = 0")
                .mapInArrow(_count_passages(ToxicityModel(scores, decay, np.zeros(1))),
                            "sum_class long, number long")
                .groupBy("sum_class").agg(F.sum("number").alias("number")).collect()):
        seen[row.sum_class + 1] = row.number
    model = ToxicityModel(scores, decay, _rarity(seen[1:], int(seen[0])))
    found = texts.mapInArrow(_train_rows(model), "toxic int, evidence double").toPandas()
    toxic, evidence = found.toxic.to_numpy(), found.evidence.to_numpy()
    weight = np.array([counts[label] / max((toxic == label).sum(), 1) for label in (0, 1)])
    weight = weight[toxic.astype(int)] * len(toxic) / sum(counts.values())
    slope, offset = _logistic(evidence, toxic, weight)
    return ToxicityModel(scores, decay, model.rarity, slope, offset)


_PASSAGES = "array<struct<start: long, end: long, score: double, chance: double>>"


def _score(model: ToxicityModel):
    def run(batches):
        for batch in batches:
            for chunk in ta.text_chunks(batch, "text"):
                evidence, passages = [], []
                for words, first, count, segments, value in _texts(chunk, model):
                    evidence.append(value)
                    base = None
                    found = []
                    chances = np.exp(-model.surprise(np.array([s[2] for s in segments]), max(count, 1)))
                    for (start, end, total), chance in zip(segments, chances.tolist(), strict=True):
                        if chance <= SIGNIFICANT:
                            if base is None:
                                offsets = ta.text_bytes(chunk.column("text"))[1]
                                base = int(offsets[len(evidence) - 1])
                            found.append({"start": int(words.starts[first + start]) - base,
                                          "end": int(words.ends[first + end - 1]) - base,
                                          "score": float(total), "chance": chance})
                    passages.append(found)
                yield pa.RecordBatch.from_arrays([
                    chunk.column("doc_id"),
                    pa.array(model.probability(np.array(evidence, np.float64))),
                    pa.array(passages, pa.list_(pa.struct([
                        ("start", pa.int64()), ("end", pa.int64()),
                        ("score", pa.float64()), ("chance", pa.float64())])))],
                    names=["doc_id", "score", "passages"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and its significant toxic passages.

    A passage is (start, end) in UTF-8 bytes with its summed log-odds and the
    number of such passages expected by chance in clean text of that length.
    Null, empty and wordless texts have no passages and the score of no evidence.
    Other columns of ``docs`` are ignored.
    """
    doc_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), f"doc_id {doc_type}, score double, passages {_PASSAGES}")


def is_held_out(parts: int, part: int):
    """Whether a document is kept from training: its id's checksum falls in ``part``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored 0.5 or more by a model fitted on the labelled ones."""
    model = fit_toxicity(docs, labels.where(~is_held_out(5, 0)))
    toxic = score_toxicity(docs, model).where("score >= 0.5").select(
        F.col("doc_id").alias("_id"))
    docs, columns = out_of_the_way(docs, "doc_id")
    return join_named(docs, stored(toxic, "toxic-ids"), F.col("doc_id") == F.col("_id"),
                      "left_anti").select(*columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(5, 0))
    return (score_toxicity(docs, fit_toxicity(docs, labels))
            .select("doc_id", is_held_out(5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    F.size("passages").alias("n_passages")))
