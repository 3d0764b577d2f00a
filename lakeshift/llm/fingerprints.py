"""Vectorised 64-bit fingerprints of words and word runs, for use inside Arrow batches.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. The fingerprints depend on the bytes alone, so every task and every run gives the
same values. Callers fold case or punctuation first, with `bytes.lower` (A-Z only) or `PLAIN`.
"""

from __future__ import annotations

import string

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
#: For `bytes.translate`: A-Z in lower case, ASCII punctuation as spaces.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                        string.ascii_lowercase.encode() + b" " * len(string.punctuation))
_INSIDE = ~np.isin(np.arange(256), list(WHITE_SPACE))
_FIRST = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of `text` start and end."""
    inside = np.zeros(len(text) + 2, bool)
    np.take(_INSIDE, np.frombuffer(text, np.uint8), out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One fingerprint per word, in order, taking eight bytes of all words at a time."""
    starts, ends = word_spans(text)
    eight = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    sizes = ends - starts
    out = mix((eight[starts] & _FIRST[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * _STEP)
    longer, at = np.flatnonzero(sizes > 8), 8
    while len(longer):
        rest = np.minimum(sizes[longer] - at, 8)
        out[longer] = mix(out[longer] * _STEP + (eight[starts[longer] + at] & _FIRST[rest]))
        at += 8
        longer = longer[sizes[longer] > at]
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One fingerprint for every run of `length` consecutive words."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _STEP + words[i : i + count]
    return mix(total)
