"""Document quality by a small byte-level convolutional network, in numpy.

Each byte has a learned vector, and one more channel says whether the text just
repeats itself there. Learned filters look at 8 bytes at a time, 4 bytes apart;
their largest outputs over chunks of 512 bytes, which overlap by half and cover
the whole text, give each chunk a score for junk. The worst chunk decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.texts import map_texts, raw_bytes

HALF, STEP, CHANNELS, FILTERS = 256, 4, 8, 24
#: Repeats are noticed if they follow each other within so many bytes.
LONGEST_PERIOD = 24


@dataclass
class QualityNet:
    """``bytes_``: a vector for each byte; ``near``, ``far``: the filters' weights for the first and last
    4 bytes they see; ``head``: the weight of each filter's maximum in a chunk's junk score."""

    bytes_: np.ndarray
    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray
    head: np.ndarray
    offset: float

    @classmethod
    def start(cls, rng: np.random.Generator) -> QualityNet:
        new = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        width = STEP * (CHANNELS + 1)
        return cls(new(256, CHANNELS, scale=0.5), new(width, FILTERS, scale=0.25), new(width, FILTERS, scale=0.25), np.zeros(FILTERS, np.float32), new(FILTERS, scale=0.2), 0.0)

    def forward(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """For texts laid end to end: each one's junk score, its worst chunk, the filters' outputs,
        and the laid-out bytes with their repeat channel."""
        sizes = np.diff(offsets)
        halves = (sizes + STEP) // HALF + 1  # with at least 4 zeros after each text
        first = np.cumsum(halves) - halves
        laid = np.zeros(int(halves.sum()) * HALF, np.uint8)
        laid[np.arange(len(data)) + np.repeat(first * HALF - offsets[:-1], sizes)] = data
        repeats = _repeats(laid)
        x = np.empty((len(laid), CHANNELS + 1), np.float32)
        x[:, :CHANNELS] = self.bytes_[laid]
        x[:, CHANNELS] = repeats
        groups = x.reshape(-1, STEP * (CHANNELS + 1))
        seen = groups @ self.near
        seen[:-1] += groups[1:] @ self.far
        seen = np.maximum(seen + self.bias, 0)
        pooled = seen.reshape(len(laid) // HALF, HALF // STEP, FILTERS).max(axis=1)
        chunks = pooled.copy()
        inner = np.ones(len(pooled), bool)
        inner[first + halves - 1] = False  # a text's last half has no other after it
        inner = np.flatnonzero(inner)
        chunks[inner] = np.maximum(pooled[inner], pooled[inner + 1])
        junk = chunks @ self.head + np.float32(self.offset)
        score = np.maximum.reduceat(junk, first)
        worst = np.array([a + int(junk[a : a + n].argmax()) for a, n in zip(first.tolist(), halves.tolist())])
        return score, worst, seen, laid, repeats, np.isin(worst, inner)


def _repeats(data: np.ndarray) -> np.ndarray:
    """1 where the next 8 bytes also stand up to LONGEST_PERIOD bytes further on."""
    out = np.zeros(len(data), bool)
    for period in range(1, LONGEST_PERIOD + 1):
        same = data[period:] == data[:-period]
        for span in (1, 2, 4):
            same = same[:-span] & same[span:]
        out[: len(same)] |= same
    return out & (data > 0)


def train(texts: list[bytes], good: np.ndarray, share_good: float, epochs: int = 8, seed: int = 7) -> QualityNet:
    """Fit a network to labelled texts (``good``: 0 or 1) with Adam.

    The classes weigh the same in training; ``share_good`` is the share of good texts
    where the network will be used. The same inputs give the same network. Without texts, every score is ``share_good``.
    """
    rng = np.random.default_rng(seed)
    net = QualityNet.start(rng)
    if not texts:
        net.head[:] = 0
    names = ["bytes_", "near", "far", "bias", "head", "offset"]
    moments = {n: [np.zeros_like(np.asarray(getattr(net, n), np.float32)) for _ in range(2)] for n in names}
    weight = np.where(good == 1, 0.5 / max(1, (good == 1).sum()), 0.5 / max(1, (good == 0).sum())) * len(good)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(texts) // 64)) if texts else ():
            data = np.frombuffer(b"".join(texts[i] for i in batch), np.uint8)
            offsets = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
            score, worst, seen, laid, repeats, two = net.forward(data, offsets)
            error = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - (1 - good[batch])) * weight[batch] / len(batch)).astype(np.float32)
            grads = {n: np.zeros_like(np.asarray(getattr(net, n), np.float32)) for n in names}
            for e, chunk, both in zip(error, worst, two):  # only the worst chunk's maxima matter
                at = chunk * (HALF // STEP)
                window = seen[at : at + (HALF // STEP) * (1 + both)]
                top = window.argmax(axis=0)
                peak = window[top, np.arange(FILTERS)]
                grads["head"] += e * peak
                grads["offset"] += e
                back = e * net.head * (peak > 0)
                grads["bias"] += back
                places = (at + top)[:, None] * STEP + np.arange(2 * STEP)
                inside = places < len(laid)
                places = np.minimum(places, len(laid) - 1)
                own = np.concatenate([net.bytes_[laid[places]], repeats[places][..., None]], axis=2) * inside[..., None]
                own = own.reshape(FILTERS, 2, -1)
                grads["near"] += own[:, 0].T * back
                grads["far"] += own[:, 1].T * back
                to_bytes = np.concatenate([net.near.T, net.far.T], axis=1).reshape(FILTERS, 2 * STEP, CHANNELS + 1)[..., :CHANNELS]
                np.add.at(grads["bytes_"], laid[places], to_bytes * (back[:, None] * inside)[..., None])
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for n in names:
                mean, square = moments[n]
                mean += 0.1 * (grads[n] - mean)
                square += 0.001 * (grads[n] ** 2 - square)
                change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                setattr(net, n, getattr(net, n) - change)
    share = min(max(share_good, 0.01), 0.99)
    net.offset = float(net.offset + np.log((1 - share) / share))
    return net


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 800) -> QualityNet:
    """A network fitted to at most ``sample`` labelled documents of each class, picked by a hash of their key.

    Labels other than 0 and 1, labels of documents that are not there, and null texts are ignored;
    if that leaves none, every text scores the share of good labels.
    """
    labels = labels.select(key, F.col(label).cast("int").alias("good"))
    counts = {r.good: r["count"] for r in labels.groupBy("good").count().collect()}
    picked = [labels.where(F.col("good") == c).orderBy(F.xxhash64(key), key).limit(sample) for c in (0, 1)]
    rows = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(picked[0].unionByName(picked[1])), key)
    rows = rows.select(text, "good", F.xxhash64(key).alias("at")).toArrow().sort_by("at")
    texts = [t.encode() for t in rows.column(text).to_pylist()]
    known = counts.get(0, 0) + counts.get(1, 0)
    share = counts.get(1, 0) / known if known else 0.5
    return train(texts, rows.column("good").to_numpy(), share)


def score(docs: DataFrame, net: QualityNet, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that each whole text is good.

    Null and empty texts get the score of a chunk of nothing. Every row is scored by
    itself; a column named score is replaced.
    """

    def make():
        def compute(texts: pa.Array) -> list:
            return [1 / (1 + np.exp(np.clip(net.forward(*raw_bytes(texts))[0].astype(np.float64), -500, 500)))]

        return compute

    return map_texts(docs, T.StructType().add("score", "double"), make, text)
