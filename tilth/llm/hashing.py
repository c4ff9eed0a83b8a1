"""64-bit hashes of words and of runs of words, for use inside tasks."""

import string
from collections.abc import Collection

import numpy as np
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALISATION_TABLE = bytes(
    b if b in _ALPHANUMERIC or b > 0x7F else 0x20 for b in range(256)
).lower()


def tokenize_words(text: bytes) -> list[bytes]:
    """The runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_NORMALISATION_TABLE).split()


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a one-to-one map that spreads every bit over all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_items(items: Collection[bytes]) -> np.ndarray:
    """One unsigned hash per item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def hash_ngrams(words: list[bytes], width: int) -> np.ndarray:
    """One unsigned hash per run of ``width`` consecutive words, in order."""
    hashes = hash_items(words)
    count = max(len(words) - width + 1, 0)
    grams = hashes[:count]
    for offset in range(1, width):
        grams = splitmix64_mix(grams) + hashes[offset : offset + count]
    return grams
