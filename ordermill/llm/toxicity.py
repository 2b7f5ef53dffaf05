"""Toxicity: a bidirectional gated recurrent network over windows of words.

A word enters as the sum of an embedding of its own (one for all rare words) and the mean embedding of
its characters, each taken with its neighbours, so that beginnings and endings tell too. Two recurrent layers read a window in both directions, attention pools their
states, and a text scores as its most toxic window; windows overlap by half and cover the whole
text. The network is small and is trained in numpy on a bounded sample of labelled texts.

Labels belong to texts, and much of a toxic text may be clean. So after a first pass over windows from
everywhere, the network learns from the window of each text that it finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.hashing import TEXT_AT_ONCE, hashed_words, joined_bytes
from ordermill.llm.language import held_out
from ordermill.llm.text import read_documents, slices, with_results, words

WINDOW = 32
STRIDE = WINDOW // 2

# Labelled texts and windows per label that the network is trained on, at most.
TRAINING_TEXTS = 4_000
TRAINING_WINDOWS = 40_000

# Windows per label of the first pass, and passes over each text's most toxic window.
FIRST_WINDOWS = 10_000
PASSES = 6

# Words in this share of the training windows (five at least) have an embedding of their own, rarer ones have one together.
KNOWN_SHARE = 0.001

# Buckets that characters with their neighbours are hashed to.
GRAM_BITS = 13

INPUTS = 16
STATES = 8
BATCH = 128
LEARNING_RATE = 0.01

Network = dict[str, np.ndarray]


def new_network(vocabulary: np.ndarray, seed: int = 7) -> Network:
    """An untrained network that knows the words with these sorted hashes."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    sides = {f"{name}{side}": value for side in "fb" for name, value in (("W", normal(INPUTS, 3 * STATES)), ("U", normal(STATES, 3 * STATES)), ("c", np.zeros(3 * STATES, np.float32)))}
    return {"vocabulary": vocabulary, "words": (0.1 * draw.normal(size=(len(vocabulary) + 2, INPUTS))).astype(np.float32), "chars": (0.1 * draw.normal(size=(1 << GRAM_BITS, INPUTS))).astype(np.float32), **sides, "look": normal(2 * STATES), "out": normal(2 * STATES), "bias": np.zeros(1, np.float32)}


def character_grams(data: np.ndarray) -> np.ndarray:
    """Bucket of each byte with the one before and the two after it, as far as its word goes; 0 between words."""
    padded = np.concatenate([[32], data, [32, 32]]).astype(np.uint32)
    before, own, after, last = (padded[i : i + len(data)] for i in range(4))
    code = before | own << np.uint32(8) | after << np.uint32(16) | np.where(after == 32, np.uint32(32), last) << np.uint32(24)
    code = (code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    code = (code ^ code >> np.uint32(12)) * np.uint32(0x297A2D39)
    return np.where(own == 32, 0, code >> np.uint32(32 - GRAM_BITS)).astype(np.int32)


def lay_out(net: Network, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the words' embeddings, character buckets of all words, where each word's start, and the bounds of texts' words.
    Words are runs of letters, A-Z taken as a-z. Word 0 stands for no word, row 1 for all rare ones."""
    data, offsets = joined_bytes(texts, lower=True, letters=True)
    hashes, starts, bounds = hashed_words(data, offsets)
    known = net["vocabulary"]
    at = np.searchsorted(known, hashes)
    rows = np.where(np.append(known, np.uint64(0))[at] == hashes, at + 2, 1) if len(known) else np.ones(len(hashes), dtype=np.int64)
    return np.concatenate([[0], rows]), np.concatenate([[0], character_grams(data)]), np.concatenate([[0], starts + 1]), bounds


def word_inputs(net: Network, rows: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.append(starts, len(data)))[:, None].astype(np.float32)
    own = net["words"][rows] + np.add.reduceat(net["chars"][data], starts) / lengths
    own[0] = 0
    return own


def window_words(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, ``windows x WINDOW`` with 0 past a text's end, and their text's index."""
    counts = np.diff(bounds)
    windows = np.maximum(1, -(-(counts - STRIDE) // STRIDE))
    text_of = np.repeat(np.arange(len(counts)), windows)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = nth[:, None] * STRIDE + np.arange(WINDOW)
    return np.where(at < counts[text_of][:, None], bounds[:-1][text_of][:, None] + at + 1, 0), text_of


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(net: Network, side: str, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States after each word, ``WINDOW x windows x STATES``, read in one direction."""
    h = np.zeros((x.shape[1], STATES), np.float32)
    states, steps = np.zeros((len(x), *h.shape), np.float32), []
    entered = x @ net["W" + side] + net["c" + side]
    for t in range(len(x)) if side == "f" else reversed(range(len(x))):
        carried = h @ net["U" + side]
        gates = _sigmoid(entered[t, :, : 2 * STATES] + carried[:, : 2 * STATES])
        update, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(entered[t, :, 2 * STATES :] + reset * carried[:, 2 * STATES :])
        if keep:
            steps.append((t, h, update, reset, new, carried[:, 2 * STATES :]))
        h = update * h + (1 - update) * new
        states[t] = h
    return states, steps


def _pool(net: Network, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention over a window's words, and the window's logit."""
    looks = np.where(present, states @ net["look"], -1e9)
    weights = np.exp(looks - looks.max(axis=0))
    weights /= weights.sum(axis=0)
    return weights, (weights[:, :, None] * states).sum(axis=0) @ net["out"] + net["bias"]


def _present(numbers: np.ndarray) -> np.ndarray:
    """Which places of a window hold a word; the first always counts."""
    present = numbers.T > 0
    present[0] = True
    return present


def score_windows(net: Network, inputs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Probability that each window is toxic."""
    scores = []
    for part in np.array_split(numbers, max(1, len(numbers) // 4096)):
        x = inputs[part.T]
        states = np.concatenate([_read(net, side, x, False)[0] for side in "fb"], axis=2)
        scores.append(_sigmoid(_pool(net, states, _present(part))[1]))
    return np.concatenate(scores)


def gradients(net: Network, layout: tuple, numbers: np.ndarray, labels: np.ndarray) -> Network:
    """Gradient of the cross-entropy over some windows, by backpropagation through time."""
    rows, data, starts, _ = layout
    inputs = word_inputs(net, rows, data, starts)
    x = inputs[numbers.T]
    runs = {side: _read(net, side, x, True) for side in "fb"}
    states = np.concatenate([runs[side][0] for side in "fb"], axis=2)
    attention, logits = _pool(net, states, _present(numbers))
    error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    pooled = (attention[:, :, None] * states).sum(axis=0)
    grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_look = attention * ((states - pooled) * d_pooled).sum(axis=2)
    grad["look"] = np.einsum("tb,tbs->s", d_look, states)
    d_states = attention[:, :, None] * d_pooled + d_look[:, :, None] * net["look"]
    d_x = np.zeros_like(x)
    for i, side in enumerate("fb"):
        own = d_states[:, :, i * STATES : (i + 1) * STATES]
        d_entered, d_u, d_h = np.zeros((*x.shape[:2], 3 * STATES), np.float32), np.zeros_like(net["U" + side]), np.zeros_like(own[0])
        for t, h, update, reset, new, carried in reversed(runs[side][1]):
            d_h = d_h + own[t]
            d_new = d_h * (1 - update) * (1 - new**2)
            d_update = d_h * (h - new) * update * (1 - update)
            d_reset = d_new * carried * reset * (1 - reset)
            through = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_entered[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_u += h.T @ through
            d_h = d_h * update + through @ net["U" + side].T
        grad |= {"U" + side: d_u, "c" + side: d_entered.sum(axis=(0, 1)), "W" + side: np.einsum("tbi,tbs->is", x, d_entered)}
        d_x += d_entered @ net["W" + side].T
    d_inputs = np.zeros_like(inputs)
    np.add.at(d_inputs, numbers.T.ravel(), d_x.reshape(-1, INPUTS))
    d_inputs[0] = 0
    grad["words"] = np.zeros_like(net["words"])
    np.add.at(grad["words"], rows, d_inputs)
    lengths = np.diff(np.append(starts, len(data)))
    grad["chars"] = np.stack([np.bincount(data, np.repeat(d / lengths, lengths), 1 << GRAM_BITS) for d in d_inputs.T], axis=1).astype(np.float32)
    return grad


def fit(windows: list[str], labels: np.ndarray, texts: np.ndarray | None = None, seed: int = 7) -> Network:
    """Train on windows that have their text's label; ``texts`` tells which windows are of one text."""
    texts = np.arange(len(windows)) if texts is None else np.unique(texts, return_inverse=True)[1]
    hashes, times = np.unique(hashed_words(*joined_bytes(windows, lower=True, letters=True))[0], return_counts=True)
    net, draw = new_network(hashes[times >= max(5, KNOWN_SHARE * len(windows))], seed), np.random.default_rng(seed)
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in net.items() if name != "vocabulary"}
    step = 0

    def learn(used: np.ndarray) -> None:
        nonlocal step
        for part in np.array_split(draw.permutation(used), max(1, len(used) // BATCH)):
            layout = lay_out(net, [windows[i] for i in part])
            numbers, text_of = window_words(layout[3])
            grad = gradients(net, layout, numbers, labels[part][text_of])
            step += 1
            for name, g in grad.items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                net[name] -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)

    if windows:
        order = draw.permutation(len(windows))
        learn(np.concatenate([order[labels[order] == value][:FIRST_WINDOWS] for value in (0, 1)]))
        for _ in range(PASSES):
            scores = np.concatenate([_score_texts(net, windows[i : i + 4096]) for i in range(0, len(windows), 4096)])
            ranked = np.lexsort((scores, texts))
            learn(ranked[np.append(texts[ranked][1:] != texts[ranked][:-1], True)])
    return net


def _score_texts(net: Network, texts: list[str]) -> np.ndarray:
    """Highest score among each text's windows."""
    rows, data, starts, bounds = lay_out(net, texts)
    numbers, text_of = window_words(bounds)
    scores = score_windows(net, word_inputs(net, rows, data, starts), numbers)
    return np.maximum.reduceat(scores, np.searchsorted(text_of, np.arange(len(texts))))


def training_windows(labelled: DataFrame) -> DataFrame:
    """Windows of rows with ``doc_id``, ``text`` and ``toxic``: for each label, those of as many texts, in an order
    by hash, as ``TRAINING_WINDOWS`` windows hold."""
    tokens = words(F.col("text"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("tokens") - STRIDE), F.lit(STRIDE))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, WINDOW), " "))
    split = labelled.select("toxic", F.xxhash64("doc_id", "text").alias("owner"), tokens.alias("tokens")).where(F.size("tokens") > 0)
    split = split.select("toxic", "owner", F.posexplode(windows).alias("nth", "window"))
    chosen = [split.where(F.col("toxic") == value).orderBy("owner", "nth").limit(TRAINING_WINDOWS) for value in (0, 1)]
    return chosen[0].unionByName(chosen[1])


def train(labelled: DataFrame) -> Network:
    """Train on rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1); others are left out."""
    rows = sorted(training_windows(labelled).collect())
    return fit([r["window"] for r in rows], np.array([r["toxic"] for r in rows], dtype=np.float32), np.array([r["owner"] for r in rows], dtype=np.int64))


def toxicity(spark: SparkSession, net: Network, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_score_texts(shared.value, texts) for texts in slices(batch, TEXT_AT_ONCE)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def judge(df: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    NULL and empty texts are scored as one window without words. Columns named like the
    results are replaced; rows that repeat are each scored."""
    scored = with_results(df, {"score": toxicity(df.sparkSession, net, F.col(text))})
    return with_results(scored, {"predicted": (F.col("score") >= 0.5).cast("int")})


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from labels of four fifths of the documents."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", held_out(F.col("doc_id"), 5, 0).alias("held_out"))
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where("toxic IN (0, 1)").select("doc_id", "toxic").where(~held_out(F.col("doc_id"), 5, 0)).distinct()
    # The limit bounds what is broadcast; equal hashes can't exceed it.
    by_hash = lambda value: labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    chosen = by_hash(0).unionByName(by_hash(1))
    return judge(docs, train(docs.join(F.broadcast(chosen), "doc_id"))).drop("text")
