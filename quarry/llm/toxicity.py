"""Toxic text found by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic documents.
A text window that repeats toxic wording compresses shorter with the toxic dictionary
than with the ordinary one; everything else compresses alike.  Each document is cut
into overlapping windows that cover all of it, the largest savings are summed up in a
few features, and a logistic curve fitted on labelled documents turns them into a
probability, so that 0.5 is the calibrated threshold.

The toxic dictionary holds the ordinary one's content followed by the wording that
recurs in toxic documents and hardly anywhere else.  Sharing the ordinary content
keeps the comparison quiet on clean text.

Defined results: a null text counts as empty; an empty text has one empty window and
saves nothing; labels that are null are left out of training; where nothing is labelled,
every document scores 0; case is ignored; other
columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.labelled import held_out, labelled_sample
from quarry.llm.runs import pieces
from quarry.tables import load

WINDOW = 64            # bytes compressed at a time
STEP = 48              # windows start this far apart, so neighbours overlap
DICTIONARY = 32_768    # bytes of the ordinary dictionary
GRAM = 5               # bytes of the pieces that tell toxic wording apart
# Matches of six bytes and more: shorter ones are chance hits between unrelated words.
COMPRESSION = dict(window_log=16, hash_log=15, chain_log=15, search_log=4, min_match=6, target_length=0,
                   strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)


@dataclass
class CompressionClassifier:
    """The two dictionaries' bytes and the fitted curve (feature means, scales, weights, intercept)."""

    ordinary: bytes
    toxic: bytes
    curve: tuple[np.ndarray, np.ndarray, np.ndarray, float] | None = None

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "curve": self.curve}  # compressors stay behind

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(**COMPRESSION)
        made = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))
        return made

    def features(self, text: bytes) -> list[float]:
        """Largest and mean largest savings over the windows, how many windows save, and the text's length."""
        if self.curve is None and not self.ordinary:
            return [0.0] * 5
        text = text.lower()
        ordinary, toxic = (c.compress for c in self.compressors)
        saved = []
        for start in range(0, max(1, len(text) - (WINDOW - STEP)), STEP):
            window = text[start:start + WINDOW]
            saved.append(len(ordinary(window)) - len(toxic(window)))
        saved.sort(reverse=True)
        best = saved[:4] + [0] * (4 - len(saved))
        return [best[0], best[1], sum(best) / 4, np.log1p(sum(s >= 2 for s in saved)), np.log1p(len(saved))]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if self.curve is None:
            return np.zeros(len(features))
        mean, scale, weights, intercept = self.curve
        return 1 / (1 + np.exp(-np.clip(((features - mean) / scale) @ weights + intercept, -500, 500)))


def _grams(text: bytes) -> np.ndarray:
    """Every run of GRAM bytes as one integer, in order."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    span = len(data) - GRAM + 1
    if span < 1:
        return np.zeros(0, np.uint64)
    return sum(data[i:i + span] << np.uint64(8 * i) for i in range(GRAM))


def toxic_wording(toxic: list[bytes], ordinary: list[bytes], least_share: float = 0.01, ratio: float = 20) -> bytes:
    """Word beginnings that recur in toxic documents and are at least ``ratio`` times
    rarer in ordinary ones, the most frequent last, where matches cost least."""
    def shares(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found, count = np.unique(np.concatenate([np.unique(_grams(t)) for t in texts] or [np.zeros(0, np.uint64)]), return_counts=True)
        return found, count

    found, count = shares(toxic)
    other, other_count = shares(ordinary)
    place = np.minimum(np.searchsorted(other, found), max(len(other) - 1, 0))
    elsewhere = np.where(other[place] == found, other_count[place], 0) if len(other) else np.zeros(len(found))
    telling = found[(count >= max(2, least_share * len(toxic)))
                    & (count / max(len(toxic), 1) > ratio * (elsewhere + 0.5) / max(len(ordinary), 1))]
    pieces: Counter[bytes] = Counter()
    for text in toxic:
        pieces.update(set(_marked_beginnings(b" " + text, telling)))
    kept = [piece for piece, documents in pieces.most_common() if documents >= 2 * least_share * len(toxic)]
    return b"".join(reversed(kept))


def _marked_beginnings(text: bytes, telling: np.ndarray) -> Iterator[bytes]:
    """From each word's leading space (or its first telling piece) to the end of its last telling piece."""
    blank = np.isin(np.frombuffer(text, np.uint8), np.frombuffer(b" \t\n\v\f\r", np.uint8))
    word = np.cumsum(blank)
    grams = _grams(text)
    marked = np.flatnonzero(np.isin(grams, telling) & (word[:len(grams)] == word[GRAM - 1:]))  # inside one word
    if len(marked):
        firsts = np.flatnonzero(np.diff(word[marked], prepend=-1))
        for first, last in zip(marked[firsts], marked[np.append(firsts[1:], len(marked)) - 1], strict=True):
            yield text[first:last + GRAM]


def _ordinary_dictionary(texts: list[bytes], most: int = 60) -> bytes:
    """Trained on at most ``most`` windows of each text, spread evenly over all of it."""
    pieces = [t[i:i + WINDOW] for t in texts for i in range(0, len(t), max(WINDOW, len(t) // most))]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces, level=1).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(pieces)[-DICTIONARY:]


def train(texts: list[bytes], labels: list[int]) -> CompressionClassifier:
    """Dictionaries from two thirds of the documents, the curve from the last third,
    whose savings the dictionaries have not seen."""
    texts = [t.lower() for t in texts]
    base = [(t, y) for i, (t, y) in enumerate(zip(texts, labels, strict=True)) if i % 3]
    rest = [(t, y) for i, (t, y) in enumerate(zip(texts, labels, strict=True)) if i % 3 == 0]
    toxic, ordinary = ([t for t, y in base if y == wanted] for wanted in (1, 0))
    content = _ordinary_dictionary(ordinary)
    model = CompressionClassifier(content, content + toxic_wording(toxic, ordinary))
    model.curve = _fit_curve(np.array([model.features(t) for t, _ in rest]), np.array([y for _, y in rest], float))
    return model


def _fit_curve(features: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Logistic regression by Newton's method, with a small penalty on the weights."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    penalty = np.diag([0.5] * features.shape[1] + [1e-3])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (chance - target) + penalty @ weights
        curvature = (design * (chance * (1 - chance))[:, None]).T @ design + penalty
        weights -= np.linalg.solve(curvature, slope)
    return mean, scale, weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: CompressionClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``; no shuffle, memory bounded by one batch."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries: under 100 kilobytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [shared.value.features(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            scores = shared.value.probabilities(np.array(found, float).reshape(len(found), -1)) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_documents: int = 4000) -> CompressionClassifier:
    """Train on at most ``max_documents`` labelled documents that are not held out."""
    texts, values = labelled_sample(docs, labels, label, max_documents)
    return train(texts, values) if texts else CompressionClassifier(b"", b"")


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity probability of every document, learned from the rows of ``labels`` that are not held out."""
    docs = load(spark, data_dir, "documents")
    scored = score(docs, fit(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(scored.doc_id).alias("held_out"), "score",
                         (scored.score >= threshold).cast("int").alias("predicted"))
