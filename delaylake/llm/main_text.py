"""Extracting the main text of web pages with a linear-chain conditional random field over their leaf blocks.

A block's features are its ancestors' tags and names and the shape of its text. The field weighs them together with the
label of the block before, is trained on labelled pages, and is decoded by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.common import map_batches
from delaylake.llm.html_blocks import Block, blocks
from delaylake.llm.training_pages import labelled_pages

LENGTHS = (2, 4, 8, 15, 30, 60)


def path_features(path: tuple[tuple[str, str], ...]) -> list[str]:
    """Tags and names of the ancestors, each tag with the one around it, and the innermost tag."""
    inside = {f"in {tag}" for tag, _ in path} | {f"name {word}" for _, names in path for word in names.split()}
    nested = {f"{a[0]} around {b[0]}" for a, b in zip(path, path[1:], strict=False)}
    return sorted(inside | nested | {f"tag {path[-1][0]}" if path else "tag none"})


def text_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    size = sum(words > n for n in LENGTHS)
    links = min(3, 4 * block.linked // (len(block.text) + 1))
    return [f"size {size}", f"links {links}", f"ends {block.text[-1] in '.!?:…'}", f"sign {block.text[0] in '©®'}"]


class MainTextField:
    """A trained field: two scores for each feature (outside, inside the article) and for each pair of labels."""

    def __init__(self, weights: dict[str, tuple[float, float]], moves: np.ndarray, start: np.ndarray):
        self.weights, self.moves, self.start = weights, moves.tolist(), start.tolist()
        self._paths: dict[tuple, tuple[float, float]] = {}
        self._texts: dict[tuple, tuple[float, float]] = {}

    def _sum(self, features: list[str]) -> tuple[float, float]:
        known = [self.weights[f] for f in features if f in self.weights]
        return sum(x[0] for x in known), sum(x[1] for x in known)

    def _remember(self, held: dict, key: tuple, features: list[str]) -> tuple[float, float]:
        if len(held) > 50_000:
            held.clear()
        value = held[key] = self._sum(features)
        return value

    def inside(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together."""
        back: list[tuple[int, int]] = []
        best: list[float] = []
        for block in page:
            around = self._paths.get(block.path) or self._remember(self._paths, block.path, path_features(block.path))
            shape = text_features(block)
            own = self._texts.get(key := tuple(shape)) or self._remember(self._texts, key, shape)
            if best:
                came = [int(best[1] + self.moves[1][y] > best[0] + self.moves[0][y]) for y in (0, 1)]
                back.append((came[0], came[1]))
                best = [best[came[y]] + self.moves[came[y]][y] + around[y] + own[y] for y in (0, 1)]
            else:
                best = [self.start[y] + around[y] + own[y] for y in (0, 1)]
        labels = [int(best[1] > best[0])] if best else []
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return [bool(x) for x in reversed(labels)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def train_field(pages: list[tuple[list[Block], list[bool]]], rounds: int = 120, rate: float = 0.25, decay: float = 1e-4) -> MainTextField:
    """Maximize the likelihood of the labels of whole pages, by Adam on gradients from the forward-backward algorithm."""
    pages = [p for p in pages if p[0]]
    names = {f: k for k, f in enumerate(sorted({f for page, _ in pages for b in page for f in path_features(b.path) + text_features(b)}))}
    longest = max(len(p[0]) for p in pages)
    real, truth = np.zeros((len(pages), longest), bool), np.zeros((len(pages), longest), int)
    where: list[int] = []
    what: list[int] = []
    for k, (page, labels) in enumerate(pages):
        real[k, : len(page)], truth[k, : len(page)] = True, labels
        for at, b in enumerate(page):
            found = [names[f] for f in path_features(b.path) + text_features(b)]
            where += [k * longest + at] * len(found)
            what += found
    values = [np.zeros((len(names), 2)), np.zeros((2, 2)), np.zeros(2)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    known = np.eye(2)[truth] * real[..., None]
    pairs = np.einsum("kta,ktb->ab", known[:, :-1], known[:, 1:])
    for step in range(1, rounds + 1):
        weights, moves, start = values
        score = np.stack([np.bincount(where, weights[what, y], real.size) for y in (0, 1)], axis=-1).reshape(*real.shape, 2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = start + score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], _log_sum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None], _log_sum(moves + (score + behind)[:, t + 1, None, :], 2), 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        share = np.exp(ahead + behind - total) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[..., None]) * real[:, 1:, None, None]
        error = (known - share).reshape(-1, 2)
        grads = [np.stack([np.bincount(what, error[where, y], len(names)) for y in (0, 1)], axis=-1), pairs - joint.sum(axis=(0, 1)),
                 (known - share)[:, 0].sum(axis=0)]
        for k, g in enumerate(grads):
            g = g / len(pages) - decay * values[k]
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            values[k] = values[k] + rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    weights = {name: tuple(values[0][k].tolist()) for name, k in names.items()}
    return MainTextField(weights, values[1], values[2])


@cache
def trained_field(pages: int = 400, seed: int = 7) -> MainTextField:
    """The field trained on ``pages`` labelled pages made by rule."""
    labelled = []
    for page, labels in labelled_pages(pages, seed):
        found = blocks(page)
        labelled.append((found, [labels.get(b.text, False) for b in found]))
    return train_field(labelled)


def extract_main_text(pages: DataFrame, field: MainTextField | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is that of the blocks in the article, in page order and joined by line breaks; it is empty if there are none,
    as for NULL and empty pages. Repeated rows each come back; other columns are ignored.
    """
    field = field or trained_field()

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = []
        for page in batch["html"].to_pylist():
            found = blocks(page or "")
            texts.append("\n".join(b.text for b, keep in zip(found, field.inside(found), strict=True) if keep))
        yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return map_batches(rows, run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
