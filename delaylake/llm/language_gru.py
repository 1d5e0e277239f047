"""Predicting the language of documents with a bidirectional gated recurrent network over bytes.

The network reads a text in fixed windows, forwards and backwards, and labels every byte from both states; a document's
probabilities are the mean over all its bytes. It is small, and is trained in numpy by backpropagation through time on
fragments of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm.common import map_batches, utf8

#: The prediction for a text without a letter.
UNDETERMINED = "und"
WINDOW = 128
#: Windows that the network reads side by side.
SIDE_BY_SIDE = 2048


def _gru(way: dict[str, np.ndarray], text: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """States of one direction, byte by byte. ``text`` is (steps, windows); states are (units, windows).

    Gates are tanh functions of half their input, which makes them logistic; inputs and recurrent weights hold the half.
    """
    units = way["u"].shape[1]
    h = np.zeros((units, text.shape[1]), np.float32)
    for row in text:
        x = way["x"].take(row, axis=1, mode="clip")
        back = way["u"] @ h
        gates = x[: 2 * units]
        gates += back[: 2 * units]
        np.tanh(gates, out=gates)
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        r, z, new = gates[:units], gates[units:], x[2 * units :]
        new += r * back[2 * units :]
        np.tanh(new, out=new)
        before, h = h, h - new
        h *= z
        h += new
        if keep is not None:
            keep.append((row, before, back[2 * units :], r, z, new))
        yield h


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


@dataclass
class ByteTagger:
    """A trained network: both directions, the output weights of each, and the languages it knows."""

    languages: list[str]
    forwards: dict[str, np.ndarray]
    backwards: dict[str, np.ndarray]

    def label(self, text: np.ndarray) -> np.ndarray:
        """Probabilities (languages, steps, windows) for each byte of ``text`` (steps, windows)."""
        scores = np.empty((len(self.languages), *text.shape), np.float32)
        for at, h in enumerate(_gru(self.forwards, text)):
            scores[:, at] = self.forwards["o"] @ h
        for at, h in enumerate(_gru(self.backwards, text[::-1])):
            scores[:, -1 - at] += self.backwards["o"] @ h
        return _softmax(scores)

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (documents, languages) over all bytes of each text; zero for an empty one."""
        total = np.zeros((len(texts), len(self.languages)))
        held: list[np.ndarray] = []
        owner: list[int] = []
        rest: list[int] = []

        def read() -> None:
            windows = np.concatenate(held)
            found = self.label(np.ascontiguousarray(windows.T, np.intp))
            found *= np.arange(WINDOW)[:, None] < np.array(rest)
            np.add.at(total, owner, found.sum(axis=1).T)
            held.clear(), owner.clear(), rest.clear()

        for k, text in enumerate(texts):
            for at in range(0, len(text), WINDOW * SIDE_BY_SIDE):
                part = text[at : at + WINDOW * SIDE_BY_SIDE]
                n = -(-len(part) // WINDOW)
                held.append(np.frombuffer(part.ljust(n * WINDOW), np.uint8).reshape(n, WINDOW))
                owner += [k] * n
                rest += [WINDOW] * (n - 1) + [len(part) - (n - 1) * WINDOW]
                if len(owner) >= SIDE_BY_SIDE:
                    read()
        if held:
            read()
        return total / np.maximum([[len(t)] for t in texts], 1) if texts else total


def _gradients(way: dict[str, np.ndarray], kept: list, outer: np.ndarray, states: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Backpropagation through time of one direction. ``outer`` is the loss gradient at its scores (languages, steps, windows)."""
    units = way["u"].shape[1]
    grads = {k: np.zeros_like(v) for k, v in way.items()}
    dh = np.zeros_like(states[0])
    for at in range(len(kept) - 1, -1, -1):
        row, before, back, r, z, new = kept[at]
        grads["o"] += outer[:, at] @ states[at].T
        dh = dh + way["o"].T @ outer[:, at]
        dnew = dh * (1 - z) * (1 - new * new)
        dgates = np.concatenate([dnew * back * r * (1 - r) * 2, dh * (before - new) * z * (1 - z) * 2, dnew])
        for k in range(3 * units):
            grads["x"][k] += np.bincount(row, dgates[k], 256)
        dgates[2 * units :] *= r
        grads["u"] += dgates @ before.T
        dh = dh * z + way["u"].T @ dgates
    return grads


def train_tagger(fragments: list[bytes], labels: list[str], units: int = 8, length: int = 48, rounds: int = 220,
                 windows: int = 192, seed: int = 7) -> ByteTagger:
    """Fit a network to labelled text fragments. Languages are drawn equally often in every round."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    if not languages:
        return ByteTagger([], {}, {})
    by = [[np.frombuffer(t.ljust(length), np.uint8).astype(np.intp) for t, x in zip(fragments, labels, strict=True) if x == lang]
          for lang in languages]
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    ways = [{"x": draw(3 * units, 256), "u": draw(3 * units, units), "o": draw(len(languages), units)} for _ in range(2)]
    first = [{k: np.zeros_like(v) for k, v in way.items()} for way in ways]
    second = [{k: np.zeros_like(v) for k, v in way.items()} for way in ways]
    for step in range(1, rounds + 1):
        truth = rng.integers(0, len(languages), windows)
        columns = []
        for lang in truth:
            text = by[lang][rng.integers(len(by[lang]))]
            at = rng.integers(len(text) - length + 1)
            columns.append(text[at : at + length])
        text = np.stack(columns, axis=1)
        kept: tuple[list, list] = ([], [])
        states = [list(_gru(way, x, k)) for way, x, k in zip(ways, (text, text[::-1]), kept, strict=True)]
        scores = np.stack([ways[0]["o"] @ a + ways[1]["o"] @ b for a, b in zip(states[0], states[1][::-1], strict=True)], axis=1)
        outer = _softmax(scores)
        outer[truth, :, np.arange(windows)] -= 1
        outer /= outer[0].size
        rate = 0.03 * (1 - step / (rounds + 1))
        for k, way in enumerate(ways):
            grads = _gradients(way, kept[k], outer[:, ::-1] if k else outer, states[k])
            for name, g in grads.items():  # Adam
                first[k][name] += 0.1 * (g - first[k][name])
                second[k][name] += 0.01 * (g * g - second[k][name])
                way[name] -= (rate * (first[k][name] / (1 - 0.9**step)) / (
                    np.sqrt(second[k][name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return ByteTagger(languages, *ways)


def fit_languages(labelled: DataFrame, documents: int = 400, characters: int = 400) -> ByteTagger:
    """Fit a network to ``labelled`` documents (``doc_id``, ``text``, ``lang``).

    Of each language, ``documents`` rows are chosen by a hash of their id, and of each a fragment of ``characters`` from a
    hashed place; that bounds what the driver holds. Ids may be missing or repeated. Rows without a text or language are
    left out.
    """
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text") - characters + 1, F.lit(1))).cast("int") + 1
    chosen = labelled.where("lang is not null and text is not null and length(trim(text)) > 0").select(
        "doc_id", "lang", F.substring("text", start, F.lit(characters)).alias("text"), (F.spark_partition_id() % 32).alias("part"))
    # First within groups of input partitions, as one language may have most documents; the first of all are among those.
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents).drop("place")
    rows = chosen.select("doc_id", "lang", "text").collect()
    rows = sorted(rows, key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"] or 0, r["text"]))
    return train_tagger([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, tagger: ByteTagger) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the bytes of the text.

    NULL texts and texts without a letter are ``und`` with score zero, as are all texts if the network knows no language.
    Input columns of those names are replaced; others come back as they are.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_has_letter"))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ready = [bool(x) and bool(tagger.languages) for x in batch["_has_letter"].to_pylist()]
        found = tagger.document_probabilities([t if ok else b"" for t, ok in zip(utf8(batch["text"]), ready, strict=True)])
        best = found.argmax(axis=1) if tagger.languages else np.zeros(len(ready), int)
        lang = [tagger.languages[k] if ok else UNDETERMINED for k, ok in zip(best, ready, strict=True)]
        score = [float(min(1.0, p[k])) if ok else 0.0 for p, k, ok in zip(found, best, ready, strict=True)]
        yield pa.record_batch([*(batch[c] for c in kept), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                              names=[*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return map_batches(rows, run, f"{schema}, lang_pred string, score double")
