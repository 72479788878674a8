"""Document quality from a byte-level convolutional network.

The network reads raw UTF-8 bytes.  A document is cut into overlapping chunks that
cover all of it; learned filters slide over each chunk, every filter keeps its
strongest response in the chunk (max pooling), a small hidden layer turns those
responses into one logit per chunk, and the mean logit of a document's chunks gives
its probability of being good text.  Both training and scoring are plain numpy.

Defined results: a null text counts as empty; an empty text is scored as one chunk of
padding; labels that are null are left out of training; where nothing is labelled, every
document scores 1; other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.labelled import held_out, labelled_sample
from quarry.llm.runs import pieces
from quarry.tables import load

CHUNK = 384          # bytes seen at once
STEP = 352           # chunks start this far apart, so neighbours overlap
WIDTH = 5            # bytes under one filter
FILTERS = 24
HIDDEN = 16
SLAB = 96            # chunks evaluated together; bounds the memory of one step
LONG = 4096          # chunks of one text that are cut at once


@dataclass
class ByteConvNet:
    """Filter tables (width, 256, filters), biases, and the two dense layers."""

    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.dense, self.dense_bias, self.out, self.out_bias]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Filter responses at every position: (chunks, positions, filters)."""
        span = chunks.shape[1] - WIDTH + 1
        total = np.take(self.filters[0], chunks[:, :span], axis=0)
        for offset in range(1, WIDTH):
            total += np.take(self.filters[offset], chunks[:, offset:offset + span], axis=0)
        return total

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        found = []
        for start in range(0, len(chunks), SLAB):
            pooled = np.maximum(self.responses(chunks[start:start + SLAB]).max(axis=1) + self.bias, 0)
            hidden = np.maximum(pooled @ self.dense + self.dense_bias, 0)
            found.append(hidden @ self.out + self.out_bias)
        return np.concatenate(found)


def chunk_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of the documents ``data[starts[i]:ends[i]]`` and the document of each chunk.

    Every byte is in at least one chunk; bytes past a document's end are zero.
    """
    sizes = ends - starts
    per_doc = 1 + np.maximum(0, -(-(sizes - CHUNK) // STEP))
    owner = np.repeat(np.arange(len(starts)), per_doc)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    at = (starts[owner] + nth * STEP)[:, None] + np.arange(CHUNK)
    inside = at < ends[owner][:, None]
    padded = data if len(data) else np.zeros(1, np.uint8)
    return np.where(inside, padded[np.minimum(at, len(padded) - 1)], np.uint8(0)), owner


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], ends[:-1]]), ends


def train(texts: list[bytes], labels: list[int], steps: int = 1500, batch: int = 64, rate: float = 0.004,
          seed: int = 7) -> ByteConvNet:
    """Fit the network by stochastic gradient descent (Adam) on random chunks of
    random documents; a quarter of them is cut short, so that short texts are learned too.
    Classes are weighted to count alike, then the output bias is moved back to the labels'
    own odds."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, FILTERS ** -0.5, (FILTERS, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
        rng.normal(0, HIDDEN ** -0.5, HIDDEN).astype(np.float32), np.zeros(1, np.float32))
    chunks, owner = chunk_bytes(*_joined(texts))
    target = np.asarray(labels, np.float32)
    share = min(max(float(target.mean()), 1e-3), 1 - 1e-3)
    weight = np.where(target == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    first = np.searchsorted(owner, np.arange(len(texts)))
    count = np.bincount(owner, minlength=len(texts))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for step in range(1, steps + 1):
        docs = rng.integers(0, len(texts), batch)
        picked = chunks[first[docs] + rng.integers(0, count[docs])]
        visible = np.where(rng.random(batch) < 0.25, rng.integers(24, CHUNK, batch), CHUNK)
        picked = np.where(np.arange(CHUNK) < visible[:, None], picked, np.uint8(0))
        pace = rate * (1 - step / (steps + 1))
        for value, slope, (mean, square) in zip(net.parameters(), _gradients(net, picked, target[docs], weight[docs]), moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    net.out_bias += np.float32(np.log(share / (1 - share)))
    return net


def _gradients(net: ByteConvNet, chunks: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Weighted log-loss gradients.  Max pooling sends each filter's slope to the one
    position that responded most."""
    responses = net.responses(chunks)
    best = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, best[:, None, :], axis=1)[:, 0] + net.bias
    active = np.maximum(pooled, 0)
    raw = active @ net.dense + net.dense_bias
    hidden = np.maximum(raw, 0)
    chance = 1 / (1 + np.exp(-(hidden @ net.out + net.out_bias)))
    error = (chance - target) * weight / len(target)
    to_raw = error[:, None] * net.out * (raw > 0)
    to_pooled = (to_raw @ net.dense.T) * (pooled > 0)
    filters = np.zeros_like(net.filters)
    rows, columns = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None, :]
    for offset in range(WIDTH):
        np.add.at(filters[offset], (chunks[rows, best + offset], np.broadcast_to(columns, best.shape)), to_pooled)
    return [filters, to_pooled.sum(0), active.T @ to_raw, to_raw.sum(0), hidden.T @ error, error.sum(keepdims=True)]


def probabilities(net: ByteConvNet, texts: list[bytes]) -> np.ndarray:
    """One probability per document, from the mean logit of its chunks."""
    if not texts:
        return np.zeros(0)
    if len(texts) == 1 and len(texts[0]) > LONG * STEP:
        mean = np.array([_long_mean(net, texts[0])])
    else:
        chunks, owner = chunk_bytes(*_joined(texts))
        mean = np.bincount(owner, net.logits(chunks), len(texts)) / np.bincount(owner, minlength=len(texts))
    return 1 / (1 + np.exp(-mean))


def _long_mean(net: ByteConvNet, text: bytes) -> float:
    """The mean logit of the same chunks, cut LONG at a time, so that memory does not grow with the text."""
    count, total = 1 + -(-(len(text) - CHUNK) // STEP), 0.0
    for first in range(0, count, LONG):
        part = text[first * STEP:(min(first + LONG, count) - 1) * STEP + CHUNK]
        total += float(net.logits(chunk_bytes(*_joined([part]))[0]).sum(dtype=np.float64))
    return total / count


def _groups(texts: list[bytes], limit: int = 1_000_000) -> Iterator[list[bytes]]:
    """Runs of neighbouring documents of about ``limit`` bytes; a longer one stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def score(docs: DataFrame, net: ByteConvNet, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``; no shuffle, memory bounded by one batch."""
    model = docs.sparkSession.sparkContext.broadcast(net)  # a few hundred kilobytes, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            scores = [probabilities(model.value, group) for group in _groups(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, net: ByteConvNet, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score of ``threshold`` or more, all columns as they are."""
    model = docs.sparkSession.sparkContext.broadcast(net)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [t or b"" for t in batch.column(place).cast(pa.binary()).to_pylist()]
            scores = [probabilities(model.value, group) for group in _groups(texts)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = 6000) -> ByteConvNet:
    """Train on at most ``max_documents`` labelled documents that are not held out."""
    texts, values = labelled_sample(docs, labels, label, max_documents)
    return train(texts, values) if texts else accepting()


def accepting() -> ByteConvNet:
    """A network that has learned nothing and accepts every text."""
    shapes = [(WIDTH, 256, FILTERS), FILTERS, (FILTERS, HIDDEN), HIDDEN, HIDDEN]
    return ByteConvNet(*[np.zeros(shape, np.float32) for shape in shapes], np.full(1, 100, np.float32))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality probability of every document, learned from the rows of ``labels`` that are not held out."""
    docs = load(spark, data_dir, "documents")
    net = fit(docs, load(spark, data_dir, "labels"))
    scored = score(docs, net)
    return scored.select("doc_id", held_out(scored.doc_id).alias("held_out"), "score",
                         (scored.score >= threshold).cast("int").alias("predicted"))
