"""Encoding texts with a public tokenizer file, one distinct pre-token at a time.

Tokenizers split a text into pre-tokens and merge each alone. Words recur, so every worker remembers the pre-tokens it
has met and asks the tokenizers library only for new ones. Texts for which the split is not certain to be the
library's (characters beyond Latin-1, control characters, or a possible special token) are encoded by the library whole,
and so are all texts if the tokenizer turns out to split otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from tokenizers import Tokenizer

#: Letters and numbers of Latin-1 (Unicode categories L and N).
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
NUMBERS = "0-9²³¹¼½¾"
#: Splits of the two kinds of tokenizer, for Latin-1 texts; white space is ASCII there.
SPLIT_BYTES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+")
SPLIT_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
UNCERTAIN = re.compile(r"[^\t-\r -~¡-¬®-ÿ]|<\|")
#: Pre-tokens a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Longer ones are rare and are merged each time they occur.
LONGEST_REMEMBERED = 64
#: Covers what tokenizers split differently: case, contractions, digits, accents, signs and runs of white space.
PROBE = "It's WE'LL they've 'd x'y 1234 12ab ½² two   spaces\n\n\tTab £$%&-_=+ «Ça» naïve ÿ ÀÉ !?! a_b http://x.y/z?q=1 \r\n end  "

#: How byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_NAMES = dict(zip(_PRINTABLE, _PRINTABLE, strict=True)) | {
    b: 0x100 + k for k, b in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))}


def merged(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """The ids of one pre-token by the library's merges, without the steps that only whole texts need."""
    model = tokenizer.model
    return lambda token: [t.id for t in model.tokenize(token.encode().decode("latin-1").translate(BYTE_NAMES))]


def splits_alike(tokenizer: Tokenizer, pieces: list[str]) -> bool:
    """Whether these pieces of ``PROBE``, merged one by one, give the ids that the library gives for the whole."""
    merge = merged(tokenizer)
    return [i for piece in pieces for i in merge(piece)] == tokenizer.encode(PROBE, add_special_tokens=False).ids


class Remembered(dict):
    """Values by pre-token, computed when first asked for."""

    def __init__(self, compute: Callable[[str], object], known: dict | None = None):
        super().__init__(known or {})
        self.compute, self.known = compute, known or {}

    def __missing__(self, token: str) -> object:
        if len(token) > LONGEST_REMEMBERED:
            return self.compute(token)
        if len(self) >= REMEMBERED + len(self.known):
            self.clear()
            self.update(self.known)
        value = self[token] = self.compute(token)
        return value


_made: dict[tuple, object] = {}


def once(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` gives, made once in each Python worker."""
    if key not in _made:
        _made.clear()
        _made[key] = make()
    return _made[key]


def load(text: str) -> Tokenizer:
    return Tokenizer.from_str(text)
