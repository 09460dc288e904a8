"""Language identification with a small recurrent network over bytes.

A bidirectional gated recurrent network reads text as UTF-8 bytes, labels
every position with a language, and a document's probabilities are the mean
over all its positions.  It is trained here with numpy by backpropagation
through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.rows import hash_share

#: Longest run of bytes that the network reads before its state starts anew.
WINDOW = 64
UNKNOWN = "und"


class ByteNetwork:
    """Bidirectional gated recurrent units over bytes with a softmax at each position.

    The gates use a clipped line for the sigmoid, which is much cheaper over
    whole corpora.  Byte 0 in a window marks positions after the end of a text.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.hidden = hidden
        k = len(languages)
        self.weights = {"out_bias": np.zeros(k, np.float32)}
        for side in ("left", "right"):
            for part, start in (("update", 0.5), ("reset", 0.5), ("new", 0)):
                self.weights[f"{side}_{part}_in"] = draw(256, hidden) + np.float32(start)
                self.weights[f"{side}_{part}"] = draw(hidden, hidden)
            self.weights[f"{side}_out"] = draw(hidden, k)

    def _read(self, side: str, windows: np.ndarray, scores: np.ndarray, keep: list | None) -> None:
        """Read ``(positions, windows)`` bytes in one direction and add to the scores of each position."""
        weights, width = self.weights, windows.shape[0]
        (to_update, update_in), (to_reset, reset_in), (to_new, new_in) = (
            (weights[f"{side}_{part}"], weights[f"{side}_{part}_in"]) for part in ("update", "reset", "new"))
        out = weights[f"{side}_out"]
        h = np.zeros((windows.shape[1], self.hidden), out.dtype)
        for at in range(width) if side == "left" else range(width - 1, -1, -1):
            now = windows[at].astype(np.intp)
            update = h @ to_update
            update += update_in.take(now, axis=0)
            np.clip(update, 0, 1, out=update)
            reset = h @ to_reset
            reset += reset_in.take(now, axis=0)
            np.clip(reset, 0, 1, out=reset)
            past = h * reset
            new = past @ to_new
            new += new_in.take(now, axis=0)
            np.tanh(new, out=new)
            after = new - h
            after *= update
            after += h
            scores[at] += (after @ out).T
            if keep is not None:
                keep.append((at, h, update, reset, past, new, after))
            h = after

    def position_probabilities(self, windows: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Language probabilities, ``(positions, languages, windows)``, of ``(positions, windows)`` bytes."""
        bias = self.weights["out_bias"]
        scores = np.empty((windows.shape[0], len(bias), windows.shape[1]), bias.dtype)
        scores[:] = bias[:, None]
        for side in ("left", "right"):
            self._read(side, windows, scores, None if traces is None else traces.setdefault(side, []))
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> tuple[float, dict]:
        """Mean loss over the positions in use, and its gradient by each weight."""
        traces: dict = {}
        probabilities = self.position_probabilities(windows, traces)
        used = (windows > 0)[:, None, :] / max(1, (windows > 0).sum())
        truth = np.eye(len(self.languages), dtype=np.float32)[:, target]
        loss = float(-(np.log(probabilities + 1e-9) * truth * used).sum())
        error = ((probabilities - truth) * used).astype(np.float32)
        slopes = {name: np.zeros_like(w) for name, w in self.weights.items()}
        slopes["out_bias"] = error.sum(axis=(0, 2))
        for side in ("left", "right"):
            to_update, to_reset, to_new, out = (
                self.weights[f"{side}_{part}"] for part in ("update", "reset", "new", "out"))
            back = np.zeros((windows.shape[1], self.hidden), np.float32)
            by_input = []
            for at, h, update, reset, past, new, after in reversed(traces[side]):
                slopes[f"{side}_out"] += (error[at] @ after).T
                back = back + error[at].T @ out.T
                by_new = back * update * (1 - new * new)
                by_past = by_new @ to_new.T
                by_update = back * (new - h) * ((update > 0) & (update < 1))
                by_reset = by_past * h * ((reset > 0) & (reset < 1))
                back = (back * (1 - update) + by_past * reset
                        + by_update @ to_update.T + by_reset @ to_reset.T)
                for part, before, slope in (("update", h, by_update), ("reset", h, by_reset), ("new", past, by_new)):
                    slopes[f"{side}_{part}"] += before.T @ slope
                by_input.append((at, by_update, by_reset, by_new))
            order, *by_parts = zip(*by_input)
            read = windows[list(order)].ravel()
            for part, by_part in zip(("update", "reset", "new"), by_parts):
                slopes[f"{side}_{part}_in"] = np.column_stack([
                    np.bincount(read, column, 256) for column in np.concatenate(by_part).T]).astype(np.float32)
        return loss, slopes

    def train(self, texts: list[str], labels: list[str], steps: int = 400, batch: int = 256,
              rate: float = 0.02, seed: int = 0) -> list[float]:
        """Fit by Adam on random windows, as many of each language; returns the losses."""
        rng = np.random.default_rng(seed)
        pools = []
        for language in self.languages:
            own = [windows_of(text.encode()) for text, label in zip(texts, labels) if label == language]
            pools.append(np.hstack(own))
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            # Where a batch is too small for all languages, the next one goes on with the others.
            target = (np.arange(batch) + step * batch) % len(pools)
            windows = np.stack([pools[k][:, rng.integers(pools[k].shape[1])] for k in target], axis=1)
            loss, slopes = self.gradients(windows, target)
            losses.append(loss)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, slope in slopes.items():
                np.clip(slope, -1, 1, out=slope)
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                move = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[name] -= (pace * move).astype(np.float32)
        return losses

    def document_probabilities(self, texts: list[bytes], at_once: int = 4096) -> np.ndarray:
        """Mean of the position probabilities over all bytes of each text."""
        sums = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([max(1, len(text)) for text in texts])
        counts = np.array([-(-len(text) // WINDOW) for text in texts])
        owners = np.repeat(np.arange(len(texts)), counts)
        windows = np.hstack([windows_of(text) for text in texts]) if texts else np.zeros((WINDOW, 0), np.uint8)
        for start in range(0, windows.shape[1], at_once):
            part = windows[:, start:start + at_once]
            found = self.position_probabilities(part)
            pooled = np.einsum("tkw,tw->wk", found, (part > 0).astype(found.dtype))
            np.add.at(sums, owners[start:start + at_once], pooled)
        return sums / sizes[:, None]


def windows_of(text: bytes) -> np.ndarray:
    """The bytes of a text as columns of ``WINDOW`` rows, the last filled up with 0."""
    data = np.frombuffer(text.replace(b"\0", b" "), np.uint8)
    columns = -(-len(data) // WINDOW)
    return np.pad(data, (0, columns * WINDOW - len(data))).reshape(columns, WINDOW).T


def fit_languages(labelled: DataFrame, per_language: int = 300, max_chars: int = 20_000) -> ByteNetwork | None:
    """Train a network on ``text`` and ``lang`` of the labelled rows.

    Every language with a labelled text is learned, from at most ``per_language``
    texts chosen by a hash of the text.  They have 20 to ``max_chars`` characters;
    a language without such texts is learned from the first ``max_chars`` characters
    of its others.  Returns ``None`` if no row can be learned from.
    """
    rows = labelled.where("lang is not null and text <> ''").select(
        "text", "lang", F.length("text").between(20, max_chars).alias("fits"), hash_share("text").alias("chance"))
    # One row per language.
    pools = (rows.groupBy("lang", "fits").agg(F.count(F.lit(1)).alias("n"), F.min("chance").alias("least"))
             .groupBy("lang").agg(F.max(F.struct("fits", "n", "least")).alias("pool")).select("lang", "pool.*"))
    # The cut leaves little more than the sample to rank, and at least one text of each language.
    cut = F.greatest((1.2 * per_language + 50) / F.col("n"), "least")
    order = Window.partitionBy("lang").orderBy("chance", "text")
    sample = (rows.join(F.broadcast(pools), ["lang", "fits"]).where(F.col("chance") <= cut)
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
              .select("lang", "rank", F.substring("text", 1, max_chars).alias("text")).collect())
    if not sample:
        return None
    sample.sort(key=lambda row: (row["lang"], row["rank"]))
    network = ByteNetwork(sorted({row["lang"] for row in sample}))
    network.train([row["text"] for row in sample], [row["lang"] for row in sample])
    return network


def predict_language(text: Column, network: ByteNetwork | None) -> Column:
    """``struct<lang_pred string, score double>`` for each whole text.

    Texts that are null or hold no letter get ``und`` with score 0, and so does
    every text if nothing could be learned.
    """
    def predict(batches):
        for texts in batches:
            known = np.array([bool(t) and network is not None and any(map(str.isalpha, t)) for t in texts], bool)
            out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
            if known.any():
                found = network.document_probabilities([t.encode() for t in texts[known]])
                out.loc[known, "lang_pred"] = np.array(network.languages, object)[found.argmax(axis=1)]
                out.loc[known, "score"] = found.max(axis=1).clip(0, 1)
            yield out

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, "lang_pred string, score double")(text)
