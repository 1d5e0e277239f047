"""Token counts of texts under a vocabulary whose words end in a mark, with a shortcut for whole words.

Many pre-tokens are one token of the vocabulary. Which strings are so is proved once, by encoding every word of the
vocabulary alone; those count as one without any merging. Only other pre-tokens are merged.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaylake.llm import tokens
from delaylake.llm.common import map_batches


def whole_tokens(tokenizer: Tokenizer, definition: str) -> frozenset[str]:
    """The strings of the vocabulary that come back as one pre-token and encode alone as exactly one token."""
    end = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    ids = sorted(i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(end))
    strings = {s.removesuffix(end).strip() for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)}
    strings |= {t.removesuffix(end) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(end)}
    plain = sorted(s for s in strings if s and not tokens.UNCERTAIN.search(s) and tokens.SPLIT_WORDS.fullmatch(s))
    encoded = tokenizer.encode_batch(plain, add_special_tokens=False)
    return frozenset(s for s, e in zip(plain, encoded, strict=True) if len(e.ids) == 1)


class Counter:
    """Counts the tokens of texts as the library does."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer = tokens.load(definition)
        merge = tokens.merged(self.tokenizer)
        self.splits = tokens.splits_alike(self.tokenizer, tokens.SPLIT_WORDS.findall(tokens.PROBE.lower()))
        self.count = tokens.Remembered(lambda token: len(merge(token)), dict.fromkeys(whole, 1))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.splits or tokens.UNCERTAIN.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.count.__getitem__, tokens.SPLIT_WORDS.findall(text.lower())))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_file`` is a tokenizers JSON file, read by the driver and sent to the workers. The shortcut serves those that
    lower-case and mark the ends of words; with others the library encodes every text. NULL and empty texts have no bytes and no tokens. Special tokens are not added; their strings inside a text
    count as the library's default has it. Repeated rows each come back; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name = hashlib.sha256(definition.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(tokens.load(definition), definition)))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        count = tokens.once(("count", name), lambda: Counter(*shared.value))
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                               "n_tokens": pa.array([count(t) for t in batch["text"].to_pylist()], pa.int64())})

    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes")
    counted = map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size, "text"), run,
                          "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
