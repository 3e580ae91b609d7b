"""Language identification with a convolutional network over bytes.

Filters of several widths run over byte embeddings, each keeps its maximum in a
fixed-length window, and a softmax weighs the maxima.  Plain numpy trains the
network on a bounded sample of labelled rows and applies it to every window of
every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviscope.llm.shared import LOWER, read_table

#: Answer for texts that are null or have no letter.
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Byte embeddings, filters by width, and the softmax layer; ``labels`` are sorted.

    ``least`` is half the lowest score of windows that the network didn't learn from: a
    text below it is in none of the languages.
    """

    labels: list[str]
    window: int
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    least: float = 0.0

    def features(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, dict]:
        """Largest answer of each filter in each window, and with ``places`` where it lies."""
        embedded = self.embedding[windows]
        n, length, depth = embedded.shape
        found, where = [], {}
        for width, bank in self.filters.items():
            spots = length - width + 1
            step = embedded.strides[1]
            rows = np.lib.stride_tricks.as_strided(
                embedded, (n, spots, width * depth), (embedded.strides[0], step, embedded.strides[2]))
            answers = (rows.reshape(n * spots, -1) @ bank).reshape(n, spots, -1)
            if places:
                where[width] = answers.argmax(1)
            found.append(answers.max(1))
        return np.maximum(np.concatenate(found, 1), 0), where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.features(windows)[0] @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text: the mean probability over all its windows.

        A text's last window is padded with spaces, and each window weighs as
        much as it has bytes of text.
        """
        size = self.window
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not known or not self.labels:
            return langs, scores
        data = [texts[i].encode(errors="replace").translate(LOWER) for i in known]
        lengths = np.array([len(d) for d in data])
        counts = -(-lengths // size)
        joined = np.frombuffer(b"".join(d.ljust(c * size) for d, c in zip(data, counts)), np.uint8)
        windows = joined.reshape(-1, size)
        each = np.concatenate([self.probabilities(windows[i:i + 512])
                               for i in range(0, len(windows), 512)])
        ends = np.cumsum(counts)
        weight = np.full(len(windows), size, float)
        weight[ends - 1] = lengths - (counts - 1) * size
        mean = np.add.reduceat(each * weight[:, None], ends - counts) / lengths[:, None]
        for i, row in zip(known, mean):
            langs[i], scores[i] = self.labels[int(row.argmax())], min(1.0, float(row.max()))
        return langs, scores


def train(windows: np.ndarray, labels: list[str], window: int = 128, depth: int = 8,
          channels: int = 16, widths: tuple[int, ...] = (2, 3, 4), steps: int = 600,
          batch: int = 128, rate: float = 4e-3, seed: int = 7) -> ByteNetwork:
    """Fit a network with Adam to ``windows`` (n x window bytes) and their labels."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.searchsorted(names, labels) if names else np.zeros(0, int)
    normal = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
    net = ByteNetwork(names, window, rng.normal(0, 0.5, (256, depth)).astype(np.float32),
                      {w: normal(w * depth, channels) for w in widths},
                      normal(len(widths) * channels, max(1, len(names))),
                      np.zeros(max(1, len(names)), np.float32))
    values = [net.embedding, *net.filters.values(), net.weights, net.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, 1 + (steps if len(names) > 1 else 0)):
        pick = rng.integers(len(windows), size=batch)
        rows, n = windows[pick], len(pick)
        hidden, where = net.features(rows, places=True)
        scores = hidden @ net.weights + net.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        error = scores / scores.sum(1, keepdims=True)
        error[np.arange(n), target[pick]] -= 1
        error /= n
        back = (error @ net.weights.T) * (hidden > 0)
        slopes = [np.zeros_like(net.embedding)]
        for k, (width, bank) in enumerate(net.filters.items()):
            part = back[:, k * channels:(k + 1) * channels]
            spots = where[width][:, :, None] + np.arange(width)
            seen = rows[np.arange(n)[:, None, None], spots]
            inputs = net.embedding[seen].reshape(n, channels, -1)
            slopes.append(np.einsum("nc,ncd->dc", part, inputs))
            to_bytes = (part[:, :, None] * bank.T[None]).reshape(-1, depth)
            np.add.at(slopes[0], seen.reshape(-1), to_bytes)
        slopes += [hidden.T @ error, error.sum(0)]
        for value, slope, (mean, square) in zip(values, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 id_col: str = "doc_id", per_language: int = 2000, window: int = 128) -> ByteNetwork:
    """Train on at most ``per_language`` rows of each language, one window from each.

    The rows are those with the smallest hashes of their ids; a hash also picks
    the place of the window, so whole texts are represented.  Rows without a
    language or a letter are left out.  A tenth of the windows is set aside to find the
    lowest score of known languages.  Of a frequent language only a share of the
    rows, four times as many as wanted, is compared.
    """
    chance = F.xxhash64(F.col(id_col).cast("string"), F.lit("sample"))
    counts = docs.filter(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).cast("string")).count().collect()
    shares = [F.lit(x) for label, n in counts for x in (label, 4.0 * per_language / n)]
    share = F.create_map(*shares)[F.col("label")] if shares else F.lit(1.0)
    length = F.length(text_col)
    start = F.lit(1) + F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("place")),
                              F.greatest(length - window, F.lit(1)))
    sample = (docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
              .select(F.col(lang_col).cast("string").alias("label"), chance.alias("chance"),
                      F.substring(F.col(text_col), start.cast("int"), F.lit(window)).alias("part"))
              .filter(F.col("chance") / 2.0 ** 64 + 0.5 <= share)
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("label").orderBy("chance", "part")))
              .filter(F.col("place") <= per_language).select("label", "part").collect())
    sample.sort()
    rows = [r.part.encode(errors="replace").translate(LOWER)[:window].ljust(window) for r in sample]
    windows, labels = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, window), np.array([r.label for r in sample])
    aside = np.arange(len(rows)) % 10 == 9
    network = train(windows[~aside], labels[~aside].tolist(), window)
    if aside.any():
        network.least = float(network.probabilities(windows[aside]).max(1).min()) / 2
    return network


def language(text: Column, network: ByteNetwork) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of a text column."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for i in range(0, len(texts), 256):
            lang, score = network.predict(texts.slice(i, 256).to_pylist())
            langs += lang
            scores += score
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    return predict(text)


def held_out(id_col: str, folds: int) -> Column:
    """Whether a row's id falls into the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_language(docs.filter(~held_out("doc_id", 3)))
    found = docs.select("doc_id", held_out("doc_id", 3).alias("held_out"),
                        language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
