"""Toxicity of texts by a small bidirectional recurrent network.

A text is read in overlapping windows of words. Each word enters with a vector
of its own (by hash) and the mean vector of its letter triples, so spellings
never seen before still count. Gated recurrent units read each window in both
directions, attention weighs the words, and the most toxic window decides.

The network is trained with NumPy on the driver, on a bounded sample of
labelled texts, and applied to whole texts by tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import SPACE, blocks, hash_words
from lakeshore.sources.tables import read_input

WINDOW, STRIDE = 32, 24
WORDS, TRIPLES = 1 << 15, 1 << 14
WIDTH, HIDDEN = 8, 8

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[SPACE] = 0


@dataclass
class Features:
    """Distinct words of some texts, and the windows over them.

    ``word`` is the row of each distinct word's vector, ``triples`` the rows of
    its letter triples from ``starts`` on. ``windows`` holds distinct words by
    position and window, -1 behind the end; ``text`` is each window's text.
    """

    word: np.ndarray
    triples: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    text: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Features of texts that lie back to back. A text without words has one empty window."""
    words = hash_words(data, offsets)
    hashes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    letters = np.concatenate([[0], _LOWER[data], [0]])
    triple = (letters[:-2] * 961 + letters[1:-1] * 31 * 961 + letters[2:] * 7919) * 40503 % (1 << 31) >> 9
    sizes = words.ends[first] - words.starts[first]
    starts = np.cumsum(sizes) - sizes
    at = np.repeat(words.starts[first] - starts, sizes) + np.arange(sizes.sum())

    counts = np.diff(words.bounds)
    per_text = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(counts)), per_text)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    place = begin + np.arange(WINDOW)[:, None]
    inside = place < counts[text]
    windows = np.full(place.shape, -1, dtype=np.int64)
    windows[inside] = back[(place + words.bounds[text])[inside]]
    return Features((hashes % np.uint64(WORDS)).astype(np.int64), triple[at] % TRIPLES, starts, windows, text)


def new_network(seed: int = 7) -> dict[str, np.ndarray]:
    """Weights before training."""
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    return {
        "word": draw(WORDS, WIDTH) * 0.3, "triple": draw(TRIPLES, WIDTH),
        "in": draw(2, 2 * WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32),
        "again": draw(2, HIDDEN, 3 * HIDDEN), "look": draw(2 * HIDDEN), "out": draw(2 * HIDDEN),
        "level": np.full(1, -2.0, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _vectors(net: dict, f: Features) -> np.ndarray:
    """The input of each distinct word, and one of zeros behind them."""
    out = np.zeros((len(f.word) + 1, 2 * WIDTH), dtype=np.float32)
    if len(f.word):
        out[:-1, :WIDTH] = net["word"][f.word]
        sizes = np.diff(np.append(f.starts, len(f.triples)))
        out[:-1, WIDTH:] = np.add.reduceat(net["triple"][f.triples], f.starts) / sizes[:, None]
    return out


def _read(net: dict, side: int, inputs: np.ndarray, windows: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction at every position; ``keep`` collects what training needs."""
    state = np.zeros((windows.shape[1], HIDDEN), dtype=np.float32)
    states = np.empty((*windows.shape, HIDDEN), dtype=np.float32)
    order = range(len(windows)) if side == 0 else range(len(windows) - 1, -1, -1)
    for t in order:
        x, u = inputs[windows[t]], state @ net["again"][side]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
        on = (windows[t] >= 0)[:, None]
        if keep is not None:
            keep.append((t, state, u[:, 2 * HIDDEN :], stay, reset, new, on))
        state = np.where(on, new + stay * (state - new), state)
        states[t] = state
    return states


def _forward(net: dict, f: Features, keep: dict | None = None) -> np.ndarray:
    """The logit of every window."""
    vectors = _vectors(net, f)
    if keep is not None:  # half the words are known by their letters only, so that new ones are recognised
        vectors[:-1, :WIDTH] *= keep["heard"]
    steps = ([], []) if keep is not None else (None, None)
    states = np.concatenate([
        _read(net, side, vectors @ net["in"][side] + net["bias"][side], f.windows, steps[side]) for side in (0, 1)
    ], axis=2)
    on = f.windows >= 0
    weight = np.where(on, np.exp(np.clip(states @ net["look"], -30, 30)), 0)
    weight /= np.maximum(weight.sum(axis=0), 1e-20)
    pooled = np.einsum("tw,twh->wh", weight, states)
    if keep is not None:
        keep.update(vectors=vectors, steps=steps, states=states, weight=weight, pooled=pooled)
    return pooled @ net["out"] + net["level"][0]


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct row numbers, and the sums of their values."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[first], np.add.reduceat(values[order], first)


def _backward(net: dict, f: Features, keep: dict, slope: np.ndarray) -> dict[str, tuple]:
    """Which rows of each weight have a gradient, and that gradient, from those of the windows' logits."""
    grads = {k: np.zeros_like(v) for k, v in net.items() if k not in ("word", "triple")}
    grads["out"], grads["level"][0] = keep["pooled"].T @ slope, slope.sum()
    pooled, states, weight = slope[:, None] * net["out"], keep["states"], keep["weight"]
    match = np.einsum("twh,wh->tw", states, pooled)
    look = weight * (match - (weight * match).sum(axis=0))
    grads["look"] = np.einsum("tw,twh->h", look, states)
    inner = weight[:, :, None] * pooled + look[:, :, None] * net["look"]
    d_vectors = np.zeros_like(keep["vectors"])
    for side in (0, 1):
        d_state = np.zeros_like(inner[0, :, :HIDDEN])
        steps = np.empty((*f.windows.shape, 3 * HIDDEN), dtype=np.float32)
        for t, state, u, stay, reset, new, on in reversed(keep["steps"][side]):
            d = d_state + inner[t, :, side * HIDDEN : (side + 1) * HIDDEN]
            d_new = d * (1 - stay) * (1 - new * new) * on
            d_x = np.concatenate([
                d * (state - new) * stay * (1 - stay) * on, d_new * u * reset * (1 - reset), d_new], axis=1)
            d_u = np.concatenate([d_x[:, : 2 * HIDDEN], d_new * reset], axis=1)
            grads["again"][side] += state.T @ d_u
            steps[t] = d_x
            d_state = np.where(on, d * stay, d) + d_u @ net["again"][side].T
        rows, sums = _summed(f.windows.ravel(), steps.reshape(-1, 3 * HIDDEN))
        d_inputs = np.zeros((len(d_vectors), 3 * HIDDEN), dtype=np.float32)
        d_inputs[rows[rows >= 0]] = sums[rows >= 0]
        grads["in"][side] = keep["vectors"].T @ d_inputs
        grads["bias"][side] = d_inputs.sum(axis=0)
        d_vectors += d_inputs @ net["in"][side].T
    out: dict = {k: (slice(None), g) for k, g in grads.items()}
    if len(f.word):
        sizes = np.diff(np.append(f.starts, len(f.triples)))
        out["word"] = _summed(f.word, d_vectors[:-1, :WIDTH] * keep["heard"])
        out["triple"] = _summed(f.triples, np.repeat(d_vectors[:-1, WIDTH:] / sizes[:, None], sizes, axis=0))
    return out


def _highest(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The highest window of each text."""
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    return np.maximum.reduceat(logits, first)


def train(texts: list[str], labels: np.ndarray, steps: int = 300, turns: int = 20, batch: int = 64, seed: int = 7) -> dict:
    """Fit a network to texts with labels 0 and 1 by Adam; a text's logit is that of its highest window.

    Takes ``steps`` steps of ``batch`` texts, but sees no text more than about
    ``turns`` times. With only one label the network is not trained.
    """
    net, rng = new_network(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=np.float32)
    if len(np.unique(labels)) < 2:
        return net
    raw = [t.encode() for t in texts]
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    queue = np.empty(0, np.int64)
    steps = min(steps, -(-turns * len(raw) // batch))
    for step in range(1, steps + 1):
        if len(queue) < min(batch, len(raw)):
            queue = rng.permutation(len(raw))
        some, queue = queue[:batch], queue[batch:]
        data = np.frombuffer(b"".join(raw[i] for i in some), np.uint8)
        f = features(data, np.concatenate([[0], np.cumsum([len(raw[i]) for i in some])]))
        keep = {"heard": rng.random((len(f.word), 1)) < 0.5}
        logits = _forward(net, f, keep)
        # Windows share the blame by how high they are, so a text is not stuck with an unlucky first guess.
        top = _highest(logits, f.text)
        part = np.exp(2 * (logits - top[f.text]))
        part /= np.bincount(f.text, weights=part)[f.text]
        slope = (part * (_sigmoid(top) - labels[some])[f.text] / len(some)).astype(np.float32)
        grads = _backward(net, f, keep, slope)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, (rows, g) in grads.items():
            first[k][rows] += 0.1 * (g - first[k][rows])
            second[k][rows] += 0.01 * (g * g - second[k][rows])
            size = np.sqrt(second[k][rows] / (1 - 0.99**step)) + 1e-6
            net[k][rows] -= rate * first[k][rows] / (1 - 0.9**step) / size
    return net


def score_bytes(net: dict, data: np.ndarray, offsets: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """The score of each text from 0 to 1: that of its highest window, over all windows."""
    f = features(data, offsets)
    logits = [_forward(net, Features(f.word, f.triples, f.starts, f.windows[:, a : a + at_once], f.text))
              for a in range(0, len(f.text), at_once)]
    return _sigmoid(_highest(np.concatenate(logits), f.text).astype(np.float64))


def _score(net: dict):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "score": pa.array(score_bytes(net, data, offsets)),
                })

    return score


def sample_labelled(docs: DataFrame, labelled: DataFrame, most: int = 8000, longest: int = 3000) -> tuple[list[str], np.ndarray]:
    """A sample of labelled texts to learn from.

    ``labelled`` has (doc_id, toxic). Takes up to ``most`` texts of at most
    ``longest`` characters, by a hash of the id, so the sample is the same for
    the same tables. Null labels are left out. Raises an error if a label is
    left without texts.
    """
    labelled = labelled.dropna()
    share = 2 * most / max(1, labelled.count())  # spares tasks from sending all they have to the driver
    labelled = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(share, 1.0) * (1 << 30))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.length("text") <= longest)
    rows = texts.join(labelled, "doc_id").orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), "text").limit(most)
    found = rows.select("text", "toxic").collect()
    if len({r.toxic for r in found}) < labelled.select("toxic").distinct().count():
        raise ValueError(f"no text of at most {longest} characters has one of the labels; allow longer ones")
    return [r.text for r in found], np.array([r.toxic for r in found])


def score_texts(docs: DataFrame, net: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; null and empty texts count as one empty window."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_score(net), "doc_id long, score double")


def clean_texts(docs: DataFrame, net: dict, below: float = 0.7, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores less than ``below``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column(text_column)):
                yield batch.slice(first, last - first).filter(pa.array(score_bytes(net, data, offsets) < below))

    return docs.mapInArrow(clean, docs.schema)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of ``documents`` by a network that learned from two thirds of the labels."""
    docs = read_input(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labelled = read_input(spark, sf_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    scores = score_texts(docs, train(*sample_labelled(docs, labelled)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
