"""Hashed n-gram logistic regression over whole texts, with calibrated probabilities.

Features are the distinct lower-cased words, word pairs and three-byte grams of
a text, hashed into a fixed number of bins.  A model is fitted in one task on
a bounded, documented sample of labelled rows; scoring runs in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.batches import WORD_BYTES, TextChunk, mix, sparing, text_chunks
from rivulet.session import stored

BITS = 20
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 32_000_000
REPEATED_WORD = np.uint64(0x5851F42D4C957F2D)


def occurrences(chunk: TextChunk, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, bin) pairs of a lower-cased chunk, limited to bins marked in ``wanted``."""
    begins, ends = chunk.runs(WORD_BYTES)
    words = chunk.hashes(begins, ends)
    owner = chunk.document_of(begins)
    same = words[1:] == words[:-1]
    same[1:] &= same[:-1]
    pairs = mix(np.where(same, REPEATED_WORD, words[:-1] * np.uint64(3) + words[1:]))
    data = chunk.data.astype(np.uint32)
    grams = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    shift = np.uint64(64 - BITS)
    found = []
    for bins, place, last in (((words >> shift).astype(np.int64), begins, begins),
                              ((pairs >> shift).astype(np.int64), begins[:-1], begins[1:]),
                              (grams, np.arange(len(grams)), np.arange(len(grams)) + 2)):
        if wanted is not None:
            keep = np.flatnonzero(wanted[bins])
            bins, place, last = bins[keep], place[keep], last[keep]
        documents = chunk.document_of(place)
        inside = documents == chunk.document_of(last)
        found.append((documents[inside] << BITS) | bins[inside].astype(np.int64))
    keys = np.unique(np.concatenate(found))
    return keys >> BITS, keys & ((1 << BITS) - 1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def descend(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], target: np.ndarray,
            penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Fit a penalised logistic regression on 0/1 features by gradient steps with adapted sizes."""
    weights, bias = np.zeros(shape[1]), float(np.log((target.mean() + 1e-3) / (1.001 - target.mean())))
    first, second = np.zeros(shape[1] + 1), np.zeros(shape[1] + 1)
    for step in range(1, steps + 1):
        error = sigmoid(np.bincount(rows, weights[columns], shape[0]) + bias) - target
        slope = np.append(np.bincount(columns, error[rows], shape[1]) + penalty * weights, error.sum()) / shape[0]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


@dataclass
class NgramModel:
    """The bins that carry a weight, the bias and the calibration line fitted on held-out rows."""

    bins: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def logits(self, column: pa.Array) -> np.ndarray:
        """The calibrated log-odds of each text of an Arrow column."""
        out = np.full(len(column), self.bias)
        table = np.zeros(1 << BITS)
        table[self.bins] = self.weights
        for chunk in text_chunks(column, lower=True) if len(self.bins) else ():
            documents, bins = occurrences(chunk, table != 0)
            out[chunk.first:chunk.first + len(chunk)] += np.bincount(documents, table[bins], len(chunk))
        return out * self.slope + self.shift

    def probability(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.logits(column))


def fit(texts: pa.Array, target: np.ndarray, least: int = 4, penalty: float = 1.0) -> NgramModel:
    """Fit on four fifths of the rows and calibrate on the rest.

    Only bins that at least ``least`` texts hold and whose share differs clearly
    between the classes get a weight.  With one class only, the model returns
    its (smoothed) share for every text.
    """
    empty = np.zeros(0, np.int64)
    n, positive = len(target), float(target.sum())
    base = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    if min(positive, n - positive) < 5:
        return NgramModel(empty, empty, base)
    held_out = np.arange(n) % 5 == 4
    held, hits = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for chunk in text_chunks(texts, lower=True):
        documents, bins = occurrences(chunk)
        known = ~held_out[documents + chunk.first]
        held += np.bincount(bins[known], minlength=1 << BITS)
        hits += np.bincount(bins[known], target[documents[known] + chunk.first], 1 << BITS)
    trained = np.flatnonzero(~held_out)
    ones, zeros = target[trained].sum(), (1 - target[trained]).sum()
    share = held / (ones + zeros)
    spread = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros)) + 1e-12
    wanted = (held >= least) & (np.abs(hits / ones - (held - hits) / zeros) / spread > 4)
    chosen = np.flatnonzero(wanted)
    if not len(chosen):
        return NgramModel(empty, empty, base)
    place = np.cumsum(wanted) - 1
    index = np.cumsum(~held_out) - 1
    found = []
    for chunk in text_chunks(texts, lower=True):
        documents, bins = occurrences(chunk, wanted)
        use = ~held_out[documents + chunk.first]
        found.append((index[documents[use] + chunk.first].astype(np.int32), place[bins[use]].astype(np.int32)))
    rows, columns = (np.concatenate(part, dtype=np.int64) for part in zip(*found))
    del found
    weights, bias = descend(rows, columns, (len(trained), len(chosen)), target[trained], penalty, 200)
    model = NgramModel(chosen, weights, bias)
    raw, truth = model.logits(texts.filter(pa.array(held_out))), target[held_out]
    if 0 < truth.sum() < len(truth):
        model.slope, model.shift = calibration(raw, truth)
    return model


def calibration(raw: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make held-out log-odds match the observed shares (Newton steps)."""
    design = np.stack([raw, np.ones(len(raw))], 1)
    line = np.array([1.0, 0.0])
    smooth = np.where(truth > 0, (truth.sum() + 1) / (truth.sum() + 2), 1 / (len(truth) - truth.sum() + 2))
    for _ in range(30):
        chance = sigmoid(design @ line)
        curve = design.T @ (design * (chance * (1 - chance) + 1e-9)[:, None]) + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(curve, design.T @ (chance - smooth) + 1e-3 * (line - [1.0, 0.0]))
    return (float(line[0]), float(line[1])) if line[0] > 0.05 else (1.0, 0.0)


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, most_bytes: int) -> DataFrame:
    """At most ``rows`` labelled texts, drawn by a hash of the id until they hold ``most_bytes`` together.

    The text that crosses the bound is the last one in.  Of several labels for one id the
    worse ones count, of several texts the first in order.
    """
    draw = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
              .orderBy(draw, "doc_id").limit(rows))
    found = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .groupBy("doc_id", "quality", "toxic").agg(F.min("text").alias("text"))
                   .withColumns({"draw": draw, "size": F.octet_length("text")}), "labelled-texts")
    before = F.sum("size").over(Window.orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    kept = found.select("doc_id", "draw", "size").withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most_bytes)
    return found.join(F.broadcast(kept.select("doc_id")), "doc_id").select("draw", "doc_id", "text", "quality", "toxic")


def fitted_models(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                  most_bytes: int = SAMPLE_BYTES) -> list[NgramModel]:
    """Two models: the chance that a text is of low quality, and that it is toxic.

    They are fitted in one executor task on a sample bounded by ``rows`` and
    ``most_bytes``; only their weights come back.
    """
    def labelled(sample: pa.Table, name: str, positive: int) -> tuple[pa.Array, np.ndarray]:
        part = sample.select(["text", name]).filter(pa.compute.is_valid(sample[name]))
        return part["text"].combine_chunks(), (part[name].to_numpy() == positive).astype(float)

    def fit_both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = list(sparing(batches))
        sample = pa.Table.from_batches(given).sort_by([("draw", "ascending"), ("doc_id", "ascending")]) if given else None
        del given
        for name, positive in (("quality", 0), ("toxic", 1)):
            model = fit(*(labelled(sample, name, positive) if sample is not None else (pa.array([], pa.string()), np.zeros(0))))
            yield pa.RecordBatch.from_pylist([{
                "name": name, "bins": model.bins.tolist(), "weights": model.weights.tolist(),
                "bias": float(model.bias), "slope": float(model.slope), "shift": float(model.shift)}], MODEL_COLUMNS)

    found = labelled_sample(documents, labels, rows, most_bytes).coalesce(1).mapInArrow(
        fit_both, "name string, bins array<long>, weights array<double>, bias double, slope double, shift double").collect()
    models = {row["name"]: NgramModel(np.array(row["bins"], np.int64), np.array(row["weights"], float), *row[3:]) for row in found}
    nothing = np.zeros(0, np.int64)
    return [models.get(name, NgramModel(nothing, nothing, 0.0)) for name in ("quality", "toxic")]


MODEL_COLUMNS = pa.schema([("name", pa.string()), ("bins", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64())),
                           ("bias", pa.float64()), ("slope", pa.float64()), ("shift", pa.float64())])
