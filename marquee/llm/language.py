"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of `WINDOW` bytes of lower-cased UTF-8, each
filter keeps its maximum over the window, and a softmax layer turns the maxima into language
probabilities. A text's prediction averages its windows, so long texts are read whole.
The network is trained in NumPy on labelled text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_rows, read

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 24
LETTER = re.compile(r"[^\W\d_]")
# Labelled documents that training may use, and windows taken from each.
TRAINING_DOCUMENTS = 6000
TRAINING_WINDOWS = 3


def windows(text: str) -> np.ndarray:
    """The text's bytes as rows of `WINDOW`, the last one padded with zeros."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    rows = -(-len(data) // WINDOW)
    out = np.zeros((rows, WINDOW), np.uint8)
    out.reshape(-1)[:len(data)] = data
    return out


def convolve(filters: list[np.ndarray], data: np.ndarray) -> list[np.ndarray]:
    """Filter responses at every position, as (rows, positions, filters)."""
    return [sum(w[k][data[:, k:data.shape[1] - len(w) + 1 + k]] for k in range(len(w))) for w in filters]


def train(data: np.ndarray, labels: np.ndarray, classes: int, steps: int = 500, batch: int = 48,
          seed: int = 7) -> dict[str, list[np.ndarray]]:
    """Fit filters, output weights and bias with Adam; gradients reach only the positions
    that max pooling selected."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    out = [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), classes)).astype(np.float32),
           np.zeros(classes, np.float32)]
    params = filters + out
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(data), batch)
        x, y = data[pick][:, :WINDOW // 2], labels[pick]
        if step % 2:
            x = data[pick][:, WINDOW // 2:]
        responses = convolve(filters, x)
        at = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([np.take_along_axis(r, a[:, None], 1)[:, 0] for r, a in zip(responses, at)], 1)
        hidden = np.maximum(pooled, 0)
        odds = hidden @ out[0] + out[1]
        p = np.exp(odds - odds.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(batch), y] -= 1
        p /= batch
        slopes = [hidden.T @ p, p.sum(0)]
        back = (p @ out[0].T) * (pooled > 0)
        filter_slopes = []
        for i, (w, a) in enumerate(zip(filters, at)):
            slope = np.zeros_like(w)
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(len(w)):
                np.add.at(slope[k], (np.take_along_axis(x, a + k, 1), np.arange(FILTERS)), own)
            filter_slopes.append(slope)
        for q, g, m, v in zip(params, filter_slopes + slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            q -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return {"filters": filters, "out": out}


def pair_tables(filters: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Responses to every pair of bytes, so that a filter of width 4 costs two lookups."""
    tables = []
    for w in filters:
        pairs = [(w[k][:, None] + w[k + 1][None]).reshape(65536, -1) for k in range(0, len(w) - 1, 2)]
        tables.append(pairs + ([w[-1]] if len(w) % 2 else []))
    return tables


def peak(responses: np.ndarray) -> np.ndarray:
    """Maximum over positions by halving, which stays vectorised over whole rows."""
    while (n := responses.shape[1]) > 1:
        half = (n + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, n - half:])
    return responses[:, 0]


def pool(tables: list[list[np.ndarray]], data: np.ndarray) -> np.ndarray:
    """Maxima of every filter over each row of `data`."""
    data = data.astype(np.intp)
    pairs = data[:, :-1] * 256 + data[:, 1:]
    pooled = []
    for width, parts in zip(WIDTHS, tables):
        n = data.shape[1] - width + 1
        total = np.take(parts[0], pairs[:, :n], axis=0)
        for i, part in enumerate(parts[1:], 1):
            total += np.take(part, (pairs if len(part) == 65536 else data)[:, 2 * i:2 * i + n], axis=0)
        pooled.append(peak(total))
    return np.concatenate(pooled, axis=1)


def probabilities(tables, out: list[np.ndarray], data: np.ndarray, rows: int = 16) -> np.ndarray:
    """Language probabilities of each window; a few windows at a time stay in the cache."""
    hidden = np.concatenate([np.maximum(pool(tables, data[i:i + rows]), 0) for i in range(0, len(data), rows)])
    odds = hidden @ out[0] + out[1]
    p = np.exp(odds - odds.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def held_out() -> F.Column:
    """Documents that no training may see; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def training_windows(docs: DataFrame) -> list[tuple[str, bytes]]:
    """Windows of at most `TRAINING_DOCUMENTS` labelled documents, picked by a hash of the id."""
    chosen = (docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def make():
        def work(ids, texts, langs):
            for doc_id, text, lang in zip(ids, texts, langs):
                if lang is not None and text and LETTER.search(text):
                    rows = windows(text)
                    for i in np.random.default_rng(abs(doc_id)).permutation(len(rows))[:TRAINING_WINDOWS]:
                        yield lang, rows[i].tobytes()
        return work

    picked = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang")
    return [tuple(r) for r in map_rows(picked, make, {"lang": "string", "data": "binary"}).collect()]


def fit_language_model(docs: DataFrame) -> tuple[list[str], dict[str, list[np.ndarray]]]:
    """Languages and network trained on the labelled documents of `docs`."""
    rows = sorted(training_windows(docs))
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return [], {}
    data = np.frombuffer(b"".join(d for _, d in rows), np.uint8).reshape(-1, WINDOW)
    labels = np.array([languages.index(lang) for lang, _ in rows])
    return languages, train(data, labels, len(languages))


def predict_language(docs: DataFrame, model: tuple[list[str], dict[str, list[np.ndarray]]] | None = None) -> DataFrame:
    """One row per document: `doc_id`, `held_out`, `lang_pred` and its probability `score`.
    A null text, a text without letters, or a corpus without labels gives `und` and 0.
    Repeated documents give repeated rows; other columns are left out."""
    languages, network = fit_language_model(docs) if model is None else model

    def make():
        tables = pair_tables(network["filters"]) if languages else None

        def work(ids, flags, texts):
            known = [i for i, text in enumerate(texts) if languages and text and LETTER.search(text)]
            scored = dict.fromkeys(range(len(texts)), ("und", 0.0))
            for i in known:
                data = windows(texts[i])
                # Windows weigh by the bytes they hold.
                weight = np.count_nonzero(data, axis=1)
                p = np.average(probabilities(tables, network["out"], data), axis=0, weights=weight + 1e-9)
                scored[i] = languages[int(p.argmax())], float(min(p.max(), 1.0))
            for i, (doc_id, flag) in enumerate(zip(ids, flags)):
                yield doc_id, flag, *scored[i]
        return work

    return map_rows(docs.select("doc_id", held_out().alias("held_out"), "text"), make, {
        "doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"})


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return predict_language(read(spark, data_dir, "documents"))
