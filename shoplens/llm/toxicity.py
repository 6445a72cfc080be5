"""A toxicity score for documents: a small bidirectional gated recurrent network, trained in numpy.

Each word enters with word and character inputs: how much more often toxic documents hold the word, and its pieces of
4 and 6 bytes. The network reads overlapping windows of 32 words in both directions, attention pools a window's states,
and a document is as toxic as its worst window. Only document labels are known, so each document trains on
the window that stands out most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import small_side
from shoplens.llm.words import mix, slices

# Labelled documents of each class that the network learns from, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 2_000
WINDOW, STEP, HIDDEN = 32, 16, 8
PIECES = (4, 6)
BUCKETS = 1 << 17
INPUTS = 1 + 2 * len(PIECES)


@dataclass
class ToxicityModel:
    """How toxic each hashed word and piece is, the network's parameters, and the calibration's slope and shift."""

    odds: np.ndarray
    parameters: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0


def fit_toxicity(documents: DataFrame, labels: DataFrame, seed: int = 0) -> ToxicityModel | None:
    """Learns from ``labels`` (doc_id, label 0/1); null ids and labels don't count, of contradicting labels the larger holds.

    None if either class has no document.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for k in (0, 1)]
    rows = documents.select("doc_id", "text").join(small_side(picked[0].union(picked[1])), "doc_id")
    # In a fixed order, as the folds and batches below follow it: reruns give the same model.
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label").toArrow()
    truth = rows.column("label").to_numpy().astype(float)
    if len(np.unique(truth)) < 2:
        return None
    return train(rows.column("text").combine_chunks(), truth, seed)


def train(column: pa.Array, truth: np.ndarray, seed: int = 0) -> ToxicityModel:
    """The model for these texts and labels, of which both classes have some."""
    texts = Texts(column)
    # A document's own words would tell its label, so its inputs come from the other half of the documents.
    # Each half has its share of both classes.
    fold = np.where(truth > 0, np.cumsum(truth > 0), np.cumsum(truth == 0)) % 2
    counts = [[texts.presence(np.flatnonzero((fold == f) & (truth == k))) for k in (0, 1)] for f in (0, 1)]
    sizes = [[((fold == f) & (truth == k)).sum() for k in (0, 1)] for f in (0, 1)]
    inputs = [texts.inputs(_log_odds(counts[1 - f], sizes[1 - f])) for f in (0, 1)]
    model = ToxicityModel(_log_odds(np.sum(counts, axis=0), np.sum(sizes, axis=0)), _initial(seed))

    places, owner = texts.windows()
    rows_in = np.where((fold[owner] == 0)[:, None, None], _gather(inputs[0], texts.codes, places), _gather(inputs[1], texts.codes, places))
    filled = places >= 0
    worst = np.where(filled, rows_in.max(axis=2), -9.0).max(axis=1)
    order = np.lexsort((-worst, owner))
    first = order[np.unique(owner[order], return_index=True)[1]]
    random = np.random.default_rng(seed)
    clean = np.flatnonzero(truth[owner] == 0)
    chosen = np.concatenate([first, random.choice(clean, min(len(clean), len(first)), replace=False)])
    _train(model.parameters, rows_in[chosen], filled[chosen], truth[owner[chosen]], random)
    worst_logit = np.full(len(truth), -np.inf)
    for start in range(0, len(owner), 8192):
        part = slice(start, start + 8192)
        np.maximum.at(worst_logit, owner[part], _forward(model.parameters, rows_in[part], filled[part])[0])
    model.slope, model.shift = _calibrated(worst_logit, truth)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) of every row: the probability that its text is toxic, over all its windows.

    Null, empty and blank texts have a single window without words. Without a model every score is 0.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = np.zeros(len(part)) if model is None else text_scores(part.column("text"), model)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def text_scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """A score for each text."""
    texts = Texts(column)
    inputs = texts.inputs(model.odds)
    projected = {side: inputs @ model.parameters["w" + side] + model.parameters["b" + side] for side in "fb"}
    places, owner = texts.windows()
    codes = np.append(texts.codes, len(inputs) - 1)  # place -1 is no word
    worst = np.full(len(column), -np.inf)
    for start in range(0, len(places), 8192):
        some = places[start : start + 8192]
        logits = _pooled(model.parameters, _states(model.parameters, {s: (p, codes) for s, p in projected.items()}, some), some >= 0)[0]
        np.maximum.at(worst, owner[start : start + 8192], logits)
    return _logistic(model.slope * worst + model.shift)


class Texts:
    """The distinct words of some texts, each text as codes of them, and the words' hashed pieces."""

    def __init__(self, column: pa.Array) -> None:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
        coded = lists.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.cast(pa.binary()).to_pylist()
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        filled = codes != words.index(b"") if b"" in words else np.ones(len(codes), bool)
        self.codes, self.borders = codes[filled], np.concatenate([[0], np.cumsum(filled)])[borders].astype(np.int64)
        self.words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words)) % np.uint64(BUCKETS)
        # Pieces start at the blank before a word and at each of its bytes, and may end with the blank after it.
        raw = np.frombuffer(b" " + b" ".join(words) + b" " * 9, np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        whole = np.ndarray(len(raw) - 7, "<u8", raw.tobytes(), strides=(1,))[: int((lengths + 1).sum())]
        self.pieces = [(mix((whole & np.uint64((1 << 8 * n) - 1)) + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64) + (k + 1) * BUCKETS for k, n in enumerate(PIECES)]
        self.lengths = lengths + 1

    def presence(self, rows: np.ndarray) -> np.ndarray:
        """In how many of the given texts each hashed word and piece is."""
        total = np.zeros((1 + len(PIECES)) * BUCKETS)
        for row in rows:
            own = np.unique(self.codes[self.borders[row] : self.borders[row + 1]])
            places = np.arange(self.lengths[own].sum()) + np.repeat(self.starts[own] - (np.cumsum(self.lengths[own]) - self.lengths[own]), self.lengths[own])
            total[np.unique(np.concatenate([self.words[own].astype(np.int64), *(p[places] for p in self.pieces)]))] += 1
        return total

    def inputs(self, odds: np.ndarray) -> np.ndarray:
        """The network's inputs of each distinct word, and of no word (the last row)."""
        columns = [odds[self.words.astype(np.int64)]]
        for piece in self.pieces:
            values = odds[piece]
            columns += [np.maximum.reduceat(values, self.starts), np.add.reduceat(values, self.starts) / self.lengths] if len(self.starts) else [values, values]
        return np.vstack([np.column_stack(columns), np.zeros(INPUTS)]).astype(np.float32)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The word places of all windows (-1 behind a text's end), and each window's text."""
        sizes = np.diff(self.borders)
        counts = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
        owner = np.repeat(np.arange(len(sizes)), counts)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
        places = within[:, None] + np.arange(WINDOW)
        return np.where(places < sizes[owner][:, None], places + self.borders[:-1][owner][:, None], -1), owner


def _log_odds(counts: list[np.ndarray], sizes: list[int]) -> np.ndarray:
    """How much likelier a toxic document has each word or piece, shrunk where few documents have it."""
    clean, toxic = counts
    share = (sizes[1] + 1) / (sizes[0] + sizes[1] + 2)
    odds = np.log((toxic + 3 * share) / max(1, sizes[1])) - np.log((clean + 3 * (1 - share)) / max(1, sizes[0]))
    return np.where(clean + toxic > 0, odds, 0.0)


def _initial(seed: int) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {"wf": (INPUTS, 3 * HIDDEN), "wb": (INPUTS, 3 * HIDDEN), "uf": (HIDDEN, 3 * HIDDEN), "ub": (HIDDEN, 3 * HIDDEN), "bf": (3 * HIDDEN,), "bb": (3 * HIDDEN,), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    return {name: (random.normal(0, 0.3, shape) if name[0] in "wuao" else np.zeros(shape)).astype(np.float32) for name, shape in shapes.items()}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _gather(inputs: np.ndarray, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    return inputs[np.append(codes, len(inputs) - 1)[places]]


def _states(p: dict[str, np.ndarray], projected: dict[str, tuple], places: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """The hidden states of both directions for each place; places without a word pass the state on."""
    states = np.zeros((len(places), WINDOW, 2 * HIDDEN), np.float32)
    for side, steps, part in (("f", range(WINDOW), slice(0, HIDDEN)), ("b", range(WINDOW - 1, -1, -1), slice(HIDDEN, None))):
        table, codes = projected[side]
        state = np.zeros((len(places), HIDDEN), np.float32)
        for t in steps:
            there = (places[:, t] >= 0)[:, None]
            given = table[:, t] if codes is None else table[codes[places[:, t]]]
            own = state @ p["u" + side]
            gates = _logistic(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if trace is not None:
                trace[side, t] = state, keep, reset, new, own[:, 2 * HIDDEN :], there
            state = np.where(there, new + keep * (state - new), state)
            states[:, t, part] = state
    return states


def _pooled(p: dict[str, np.ndarray], states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over a window's places: its logit, the weights and the pooled state."""
    weights = np.where(filled, np.exp(np.clip(states @ p["attend"], -30, 30)), 0)
    weights = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-30)
    pooled = np.einsum("nt,nth->nh", weights, states)
    return pooled @ p["out"] + p["bias"][0], weights, pooled


def _forward(p: dict[str, np.ndarray], x: np.ndarray, filled: np.ndarray, trace: dict | None = None) -> tuple[np.ndarray, ...]:
    projected = {side: (x @ p["w" + side] + p["b" + side], None) for side in "fb"}
    states = _states(p, projected, np.where(filled, 0, -1), trace)
    return *_pooled(p, states, filled), states


def gradients(p: dict[str, np.ndarray], x: np.ndarray, filled: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """The mean log loss of some windows and its derivative by every parameter."""
    trace: dict = {}
    logits, weights, pooled, states = _forward(p, x, filled, trace)
    chance = _logistic(logits)
    loss = -np.mean(np.log(np.where(truth > 0, chance, 1 - chance) + 1e-12))
    error = ((chance - truth) / len(truth)).astype(np.float32)
    grads = {name: np.zeros_like(value) for name, value in p.items()}
    grads["out"], grads["bias"] = error @ pooled, np.array([error.sum()])
    by_pooled = error[:, None] * p["out"]
    by_score = weights * (np.einsum("nh,nth->nt", by_pooled, states) - (by_pooled * pooled).sum(axis=1)[:, None])
    grads["attend"] = np.einsum("nt,nth->h", by_score, states)
    by_states = weights[:, :, None] * by_pooled[:, None] + by_score[:, :, None] * p["attend"]
    for side, steps, part in (("f", range(WINDOW - 1, -1, -1), slice(0, HIDDEN)), ("b", range(WINDOW), slice(HIDDEN, None))):
        carried = np.zeros((len(x), HIDDEN), np.float32)
        for t in steps:
            state, keep, reset, new, own, there = trace[side, t]
            total = carried + by_states[:, t, part]
            by_new = np.where(there, total * (1 - keep) * (1 - new**2), 0)
            by_keep = np.where(there, total * (state - new) * keep * (1 - keep), 0)
            by_reset = by_new * own * reset * (1 - reset)
            by_given = np.hstack([by_keep, by_reset, by_new])
            by_own = np.hstack([by_keep, by_reset, by_new * reset])
            grads["w" + side] += x[:, t].T @ by_given
            grads["b" + side] += by_given.sum(axis=0)
            grads["u" + side] += state.T @ by_own
            carried = np.where(there, total * keep, total) + by_own @ p["u" + side].T
    return float(loss), grads


def _train(p: dict[str, np.ndarray], x: np.ndarray, filled: np.ndarray, truth: np.ndarray, random: np.random.Generator, steps: int = 400, batch: int = 256, rate: float = 0.01) -> None:
    """Adam over random batches."""
    mean, square = ({name: np.zeros_like(value) for name, value in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = random.choice(len(x), min(batch, len(x)), replace=False)
        for name, grad in gradients(p, x[rows], filled[rows], truth[rows])[1].items():
            mean[name] = 0.9 * mean[name] + 0.1 * grad
            square[name] = 0.99 * square[name] + 0.01 * grad**2
            p[name] = (p[name] - rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def _calibrated(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the documents' logits.

    Newton's method on evenly scaled logits, each step halved until it lowers the loss. Goals a little short of 0 and 1
    keep the curve from growing without end where the logits part the classes.
    """
    mean, deviation = logits.mean(), max(float(logits.std()), 1e-6)
    x, toxic = np.column_stack([(logits - mean) / deviation, np.ones(len(logits))]), truth.sum()
    goals, beta = np.where(truth > 0, (toxic + 1) / (toxic + 2), 1 / (len(truth) - toxic + 2)), np.zeros(2)

    def loss(at: np.ndarray) -> float:
        return float(np.sum(np.logaddexp(0, x @ at) - goals * (x @ at)) + 0.005 * at @ at)

    for _ in range(25):
        chance = _logistic(x @ beta)
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (chance - goals) + 0.01 * beta)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
    slope = max(float(beta[0]), 1e-3) / deviation
    return slope, float(beta[1] - slope * mean)
