"""Document quality classifier: averaged subword embeddings with a softmax on top.

Features are hashed words, hashed runs of four bytes and a mark for words that repeat the word
before. Each hash bucket has a learned vector; a document is the mean of its features' vectors, and
a softmax layer gives its class. Training is stochastic gradient descent in numpy in one task, over
at most ``MAX_TRAINING_DOCS`` labelled documents, spread over all of them by hash. Once trained, each
bucket's vector is folded into its share of the score, so scoring a text is one mean of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from firmmatch.llm.text import SPACED_WORDS, mix, slices, word_hashes

MAX_TRAINING_DOCS = 2000
TRAINING_SLICE_BYTES = 1 << 18
MAX_TRAINING_CHARS = 1_000_000
BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 8
RATE = 20.0
KEEP_SCORE = 0.3
HOLD_OUT_FOLDS = 5

_REPEAT, _START = 0, 1


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of consecutive texts, and how many each text has."""
    words = word_hashes(data, offsets, SPACED_WORDS)
    shift = np.uint64(64 - BUCKET_BITS)
    word_buckets = (mix(words.hashes) >> shift).astype(np.int32)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    word_buckets[again] = _REPEAT
    packed = np.zeros(max(0, len(data) - 3), np.uint32)
    for i in range(4):
        packed |= data[i : i + len(packed)].astype(np.uint32) << np.uint32(8 * i)
    grams = ((packed * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    return word_buckets, words.first, grams


def _gram_ranges(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte run of each text; runs over a text's end belong to none."""
    return offsets[:-1], np.maximum(offsets[1:] - 3, offsets[:-1])


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fit the embeddings and the softmax layer; returns each bucket's log-odds for label 1.

    The last number is the layer's own bias.
    """
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for _, offsets, data in slices(texts, TRAINING_SLICE_BYTES):
        words, first, grams = features(data, offsets)
        for i, (a, b) in enumerate(zip(*_gram_ranges(offsets))):
            found, counts = np.unique(np.concatenate([words[first[i] : first[i + 1]], grams[a:b], [_START]]), return_counts=True)
            rows.append((found, (counts / counts.sum()).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)[labels.astype(int)]
    steps = EPOCHS * len(rows)
    for step, row in enumerate(i for _ in range(EPOCHS) for i in random.permutation(len(rows))):
        rate = RATE * (1 - step / steps)
        found, shares = rows[row]
        mean = shares @ vectors[found]
        odds = np.exp((z := mean @ layer + bias) - z.max())
        error = odds / odds.sum() - targets[row]
        vectors[found] -= rate * shares[:, None] * (layer @ error)
        layer -= 0.05 * rate * np.outer(mean, error)
        bias -= 0.001 * rate * error
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    sums = lambda values, a, b: (total := np.concatenate([[0.0], np.cumsum(values)]))[b] - total[a]
    for batch in batches:
        scores = []
        for _, offsets, data in slices(batch.column("text")):
            words, first, grams = features(data, offsets)
            a, b = _gram_ranges(offsets)
            total = sums(weights[words], first[:-1], first[1:]) + sums(weights[grams], a, b) + weights[_START]
            scores.append(1 / (1 + np.exp(-(total / (np.diff(first) + b - a + 1) + weights[-1]))))
        scores = np.concatenate(scores) if scores else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: one in ``HOLD_OUT_FOLDS`` by the id's checksum; those without an id too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0, F.lit(True))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("quality", pa.int32())])).combine_chunks()
    if len(rows):
        weights = train(rows["text"].combine_chunks(), rows["quality"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> np.ndarray:
    """Train on at most ``max_docs`` labelled documents outside the held-out fold.

    Rows without an id, a label of 0 or 1 or a text are not learned from; an id labelled twice
    counts once, with the smaller label. Texts above ``MAX_TRAINING_CHARS`` are scored but not learned
    from. Without any labelled document every score is 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= MAX_TRAINING_CHARS)
        .join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).repartition(1).sortWithinPartitions("doc_id")
    )
    trained = rows.select("text", F.col("quality").cast("int")).mapInArrow(_train, "weights binary").first()
    return np.frombuffer(trained.weights, np.float32) if trained else np.zeros((1 << BUCKET_BITS) + 1, np.float32)


def score_documents(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` columns and the ``score`` (0 to 1, higher: better) of every document.

    Null and empty texts get the score of a text without words.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, score double"
    scored = rows.mapInArrow(lambda batches: _score(batches, shared.value), schema)
    return scored.select(*[F.col("row")[c].alias(c) for c in keep], "score")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document whether it was held out of training, its score and the predicted label."""
    return score_documents(docs, fit(docs, labels), ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, all columns kept."""
    return score_documents(docs, fit(docs, labels), docs.columns).where(F.col("score") >= KEEP_SCORE).select(*docs.columns)
