"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which some give its quality away. Each
passage is encoded by a small network, gated attention (a tanh branch times a sigmoid
branch) weighs the encoded passages, and the weighted mean is scored. Only
documents have labels; the weights of passages are learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storeline.llm.common import cut, prepare
from storeline.llm.hashing import SPACE, word_hashes
from storeline.llm.near_duplicates import byte_ranges

PASSAGE = 1000  # bytes
FEATURES = 256 + 5


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text (one at least).

    They are the shares of the 256 byte values (square roots), the logarithm of the size, and for the
    passage's text the shares of spaces, of distinct words, of words that repeat the one before, and the
    mean word size.
    """
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.cumsum(counts) - counts
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner = np.repeat(first, sizes) + at // PASSAGE
    rows = int(counts.sum())
    bytes_of = np.bincount(owner * 256 + data, minlength=rows * 256).reshape(rows, 256)
    size = np.maximum(bytes_of.sum(axis=1), 1)
    out = np.zeros((rows, FEATURES), np.float32)
    out[:, :256] = np.sqrt(bytes_of / size[:, None])
    out[:, 256] = np.log1p(size) / 7
    out[:, 257] = bytes_of[:, SPACE].sum(axis=1) / size
    words, many = word_hashes(texts)
    # A word belongs to the passage at its share of the text's words.
    nth = np.arange(len(words)) - np.repeat(np.cumsum(many) - many, many)
    place = np.repeat(first, many) + nth * np.repeat(counts, many) // np.maximum(np.repeat(many, many), 1)
    total = np.maximum(np.bincount(place, minlength=rows), 1)
    order = np.lexsort((words, place))
    new = np.append(True, (words[order][1:] != words[order][:-1]) | (place[order][1:] != place[order][:-1]))[:len(words)]
    out[:, 258] = np.bincount(place[order][new], minlength=rows) / total
    again = np.append(False, (words[1:] == words[:-1]) & (place[1:] == place[:-1]))[:len(words)]
    out[:, 259] = np.bincount(place[again], minlength=rows) / total
    out[:, 260] = np.minimum(size / total, 50) / 10
    return out, counts


@dataclass
class Attention:
    """Encoder, gated attention and scorer; ``weights`` are its arrays by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int = 32, gate: int = 16, seed: int = 0) -> "Attention":
        draw = np.random.default_rng(seed)
        shape = {"w": (FEATURES, hidden), "v": (hidden, gate), "u": (hidden, gate), "a": (gate, 1), "c": (hidden, 1)}
        weights = {k: draw.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shape.items()}
        return cls(weights | {"b": np.zeros(hidden, np.float32), "d": np.zeros(1, np.float32),
                              "mean": np.zeros(FEATURES, np.float32), "scale": np.ones(FEATURES, np.float32)})

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(counts) - counts
        x = np.clip((x - w["mean"]) / w["scale"], -5, 5)
        h = np.tanh(x @ w["w"] + w["b"])
        t, s = np.tanh(h @ w["v"]), 1 / (1 + np.exp(-(h @ w["u"])))
        e = np.exp(np.clip((t * s) @ w["a"], -20, 20))
        share = e / np.repeat(np.add.reduceat(e, first), counts, axis=0)
        z = np.add.reduceat(share * h, first)
        p = 1 / (1 + np.exp(-np.clip(z @ w["c"] + w["d"], -30, 30)))
        return {"x": x, "h": h, "t": t, "s": s, "share": share, "z": z, "p": p[:, 0]}

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, counts)
        out = ((f["p"] - labels) / len(labels))[:, None]
        dz = np.repeat(out @ w["c"].T, counts, axis=0)
        mean = np.repeat(f["z"], counts, axis=0)
        de = f["share"] * ((f["h"] - mean) * dz).sum(axis=1, keepdims=True)
        dt, ds = de @ w["a"].T * f["s"] * (1 - f["t"] ** 2), de @ w["a"].T * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["share"] * dz + dt @ w["v"].T + ds @ w["u"].T) * (1 - f["h"] ** 2)
        return {"w": f["x"].T @ dh, "b": dh.sum(axis=0), "v": f["h"].T @ dt, "u": f["h"].T @ ds,
                "a": (f["t"] * f["s"]).T @ de, "c": f["z"].T @ out, "d": out.sum(axis=0)}

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 12,
            batch: int = 64, rate: float = 0.003, seed: int = 1) -> "Attention":
        """Minimise the cross-entropy by Adam over shuffled batches of documents."""
        self.weights |= {"mean": x.mean(axis=0), "scale": x.std(axis=0) + 0.01}
        first, draw = np.cumsum(counts) - counts, np.random.default_rng(seed)
        moments = {k: [0.0, 0.0] for k in "wbvuacd"}
        step = 0
        for epoch in range(epochs):
            order = draw.permutation(len(labels))
            for k in range(0, len(order), batch):
                docs = order[k:k + batch]
                rows = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in docs])
                step += 1
                for name, g in self.gradients(x[rows], counts[docs], labels[docs]).items():
                    g = g + 1e-4 * self.weights[name]
                    m = moments[name]
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                    change = m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
                    self.weights[name] = (self.weights[name] - rate * (1 - epoch / epochs) * change).astype(np.float32)
        return self


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        for a, b in byte_ranges(texts):
            x, counts = passages(texts[a:b])
            ends = np.cumsum(counts)
            rows = [x[e - n:e].astype(np.float16).tobytes() for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("label")[a:b], pa.array(rows, pa.binary())], ["label", "bag"])


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        for a, b in byte_ranges(texts):
            score = model.value.forward(*passages(texts[a:b]))["p"].astype(float)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c)[a:b] for c in batch.schema.names), pa.array(score)], [*batch.schema.names, "score"])


def train(docs: DataFrame, labels: DataFrame, documents: int = 6_000, sample_bytes: int = 100_000_000) -> Attention:
    """Fit the model to at most ``documents`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1).

    The rows with the smallest hashes of their ids are taken, with their whole texts, up to ``sample_bytes`` of
    text in all; that many fit on one driver once encoded. Labels that are null or have no document are passed over. Without both labels the model scores every text 0.5.
    """
    spark = docs.sparkSession
    prepare(spark)
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    chosen = cut(known.orderBy(F.xxhash64("doc_id"), "label").limit(documents))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    order = (F.xxhash64("doc_id"), "doc_id", "label", "size")
    sizes = texts.select("doc_id", "label", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    sizes = cut(sizes.withColumn("total", F.sum("size").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))))
    beyond = sizes.where(F.col("total") >= sample_bytes).select("doc_id").distinct()
    texts = texts.join(F.broadcast(beyond), "doc_id", "left_anti").select(
        F.col("label").cast("int").alias("label"), "text")
    bags = texts.mapInArrow(_encode, "label int, bag binary").collect()
    model = Attention.new()
    target = np.array([b.label for b in bags], np.float32)
    if len(set(target.tolist())) < 2:
        model.weights |= {"c": model.weights["c"] * 0}
        return model
    rows = [np.frombuffer(b.bag, np.float16).reshape(-1, FEATURES) for b in bags]
    return model.fit(np.concatenate(rows).astype(np.float32), np.array([len(r) for r in rows]), target)


def score(docs: DataFrame, model: Attention) -> DataFrame:
    """``docs`` with the column ``score``: how likely label 1 is for the whole ``text``.

    Null and empty texts are one empty passage. A column of that name is replaced.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(partial(_score, model=docs.sparkSession.sparkContext.broadcast(model)), schema)
