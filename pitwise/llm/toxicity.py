"""Toxicity of documents, learnt from document labels by way of their sentences.

A document is toxic if any of its sentences is.  Each sentence gets a probability
from its words and their stems, and a document's score is their noisy-or: one minus
the chance that no sentence is toxic.  The weights are fitted so that these scores
match the documents' labels; the sentence scores then tell where the offence is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import batches

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")

#: Log-odds from which telling words raise a sentence, one in 100,000.  Sentences without such words are clean, however many.
PLAIN_LOG_ODDS = float(np.log(1e-5))


def features(word: str) -> list[str]:
    """A lower-case word and its beginnings of 3 to 6 letters, which stand for its stem."""
    return [word + "$", *(word[:size] for size in range(3, min(len(word), 7)))]


def _telling(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Numbers of the features that occur clearly more often in toxic documents than by chance."""
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        counts[int(label)].update({f for word in set(WORD.findall(text.lower())) for f in features(word)})
    rate = toxic.mean()
    found = [f for f, hits in counts[1].items() if hits >= 3 and hits - (e := rate * (hits + counts[0][f])) > 4 * e**0.5]
    return {name: k for k, name in enumerate(sorted(found))}


def fit_word_weights(texts: list[str], toxic: list[int], penalty: float = 0.1, rounds: int = 300) -> dict[str, float]:
    """Weights of features, fitted by gradient descent on the noisy-or likelihood of the documents' labels."""
    labels = np.array(toxic, bool)
    if not labels.any() or labels.all():
        return {}
    names = _telling(texts, labels)
    doc_of, sentence, feature = [], [], []
    for doc, text in enumerate(texts):
        for match in SENTENCE.findall(text.lower()):
            held = {names[f] for word in set(WORD.findall(match)) for f in features(word) if f in names}
            if held:
                sentence += [len(doc_of)] * len(held)
                feature += held
                doc_of.append(doc)
    doc_of, sentence, feature = (np.array(x, np.int64) for x in (doc_of, sentence, feature))
    weights, step = np.zeros(len(names)), np.zeros(len(names))
    speed = np.zeros(len(names))
    for turn in range(1, rounds + 1):
        score = 1 / (1 + np.exp(-(PLAIN_LOG_ODDS + np.bincount(sentence, weights[feature], len(doc_of)))))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(score, 1 - 1e-12)), len(texts)))[doc_of]
        # of a clean document every sentence errs by its score; of a toxic one they share what is unexplained
        error = np.where(labels[doc_of], -score * clean / np.maximum(1 - clean, 1e-12), score)
        slope = np.bincount(feature, error[sentence], len(names)) + penalty * weights
        step = 0.9 * step + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        weights -= 0.2 * (step / (1 - 0.9**turn)) / (np.sqrt(speed / (1 - 0.99**turn)) + 1e-8)
    return {name: float(weights[k]) for name, k in names.items() if abs(weights[k]) > 1e-3}


class SentenceScorer:
    """Scores texts with fitted weights, remembering which words tell anything."""

    def __init__(self, weights: dict[str, float], most_words: int = 500_000):
        self.weights, self.most_words = weights, most_words
        self.seen: set[str] = set()
        self.telling: dict[str, list[str]] = {}

    def score(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The noisy-or over the sentences of ``text``, and from where to where the offending ones reach."""
        if len(self.seen) > self.most_words:
            self.seen.clear()
        words = set(WORD.findall(text.lower()))
        for word in words - self.seen:
            if held := [f for f in features(word) if f in self.weights]:
                self.telling[word] = held
        self.seen |= words
        if words.isdisjoint(self.telling):
            return 0.0, []
        clean, spans = 0.0, []
        for match in SENTENCE.finditer(text):
            held = {f for word in WORD.findall(match[0].lower()) for f in self.telling.get(word, ())}
            if not held:
                continue
            odds = min(PLAIN_LOG_ODDS + sum(self.weights[f] for f in sorted(held)), 30.0)
            clean -= float(np.logaddexp(0.0, odds))
            if odds >= 0:
                spans.append(match.span())
        return -float(np.expm1(clean)), spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> dict[str, float]:
    """Fit word weights on at most ``most_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; rows with null are left out).  A
    document with both labels counts as toxic.
    Without labels of both kinds there are no weights and every text is clean.
    """
    chosen = labels.where("toxic IS NOT NULL").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # bounded by most_rows, whatever the number of documents
    rows = rows.join(F.broadcast(chosen), "id").select("text", "toxic").collect()
    rows.sort()
    return fit_word_weights([row.text for row in rows], [row.toxic for row in rows])


def score_toxicity(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``offending`` (start and end of each toxic sentence) of every row.

    Whole texts are scored.  A null or empty text has no sentence and scores 0;
    rows that repeat an id each get a row; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(sent.value)
        for batch in batches(rows):
            scores, found = zip(*(scorer.score(text or "") for text in batch.column(1).to_pylist()))
            found = [[{"start": start, "end": end} for start, end in each] for each in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, spans)], ["id", "score", "offending"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(run, "id long, score double, offending array<struct<start: int, end: int>>")
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, weights: dict[str, float], threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without rows that score ``threshold`` or more, all columns unchanged.

    Rows are judged one by one by their whole text, so that repeated ids don't matter; null
    and empty texts stay, and an empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index(text_col)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(sent.value)
        for batch in batches(rows):
            yield batch.filter(pa.array([scorer.score(text or "")[0] < threshold for text in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
