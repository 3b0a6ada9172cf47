"""Sorting and searching 64-bit hashes. Exact for any values, and optimised for uniformly distributed ones."""

import numpy as np

_INTERPOLATION_STEPS = 3
_LAST_STEPS = (8, 4, 2, 1)


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort keys by their high bits. Indices are packed into the low bits, since a plain sort is fastest."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order, and the index of each input hash in that array."""
    order = approximate_argsort(hashes)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        # The array is nearly sorted, so a merge sort finishes it in about one pass.
        fixup_order = sorted_hashes.argsort(kind="stable")
        order = order.take(fixup_order)
        sorted_hashes = sorted_hashes.take(fixup_order)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = is_first.astype(np.int64).cumsum() - 1
    return sorted_hashes.compress(is_first), inverse_indices


def interpolation_search(entries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target hash's left insertion point in `entries`, which must be sorted and non-empty.

    In an array far larger than the CPU cache, binary search incurs a cache miss at nearly every step.
    Interpolating on the hash value gets within a few entries of the target in three reads. Only targets for which
    that fails fall back to binary search.
    """
    density = len(entries) / 2**64
    indices = (targets * density).astype(np.int64)
    for _ in range(_INTERPOLATION_STEPS):
        indices += (
            (targets - entries.take(indices, mode="clip")).view(np.int64) * density
        ).astype(np.int64)
    indices -= _LAST_STEPS[0]
    for step in _LAST_STEPS:
        indices += step * (entries.take(indices + step, mode="clip") < targets)

    needs_fallback = (entries.take(indices, mode="clip") >= targets) | (
        entries.take(indices + 1, mode="clip") < targets
    )
    indices += 1
    indices[needs_fallback] = np.searchsorted(entries, targets[needs_fallback])
    return indices
