"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from collections.abc import Sequence

import numpy as np

from tilth.llm.hashing import GOLDEN_RATIO, hash_ngrams, splitmix64_mix

UNSET = np.iinfo(np.uint64).max

# Each element stores its own permutation of all slots, so process elements in chunks to bound memory.
ELEMENTS_PER_PASS = 1 << 17


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct word-shingle hashes. A text under ``width`` words is one shingle."""
    words = text.lower().split()
    hashes = np.sort(hash_ngrams(words, min(width, len(words)) or 1))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def compute_signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Return one signature per set. The fraction of matching slots estimates Jaccard similarity.

    Each element generates its own permutation of the slots and assigns the slot at rank j a
    candidate value of j plus a random fraction, in units of 2**-32. Each slot keeps its minimum.
    An element uses each rank only once, so the minima are spread evenly across elements, giving
    lower variance than MinHash.
    """
    signatures = np.full((len(sets), n_slots), UNSET)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    for start in range(0, len(elements), ELEMENTS_PER_PASS):
        chunk = slice(start, start + ELEMENTS_PER_PASS)
        _update_signatures(signatures, set_ids[chunk], elements[chunk])
    return signatures


def _update_signatures(
    signatures: np.ndarray, set_ids: np.ndarray, state: np.ndarray
) -> None:
    """Update the minima in ``signatures`` in place, using each element as an initial PRNG ``state``.

    The Fisher-Yates shuffles advance one rank at a time. A set stops early once all its slots hold
    the current rank or lower, since higher ranks cannot reduce the minimum.
    """
    n_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(state)
    )
    offsets = np.arange(len(state)) * n_slots
    for rank in range(n_slots):
        if not len(state):
            break
        state = state + GOLDEN_RATIO
        random_bits = splitmix64_mix(state)
        swap_idx = (
            offsets
            + rank
            + (((random_bits >> 32) * (n_slots - rank)) >> 32).astype(np.int64)
        )
        slot = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slot,
            (random_bits & 0xFFFFFFFF) + (rank << 32),
        )
        active = ((signatures.max(axis=1) >> 32) > rank)[set_ids]
        if not active.all():
            set_ids = set_ids[active]
            state = state[active]
            offsets = offsets[active]


def compute_band_keys(rows: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band with its index."""
    keys = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for values in rows.reshape(len(rows), n_bands, -1).transpose(2, 0, 1):
        keys = splitmix64_mix(keys + values)
    return keys.view(np.int64)
