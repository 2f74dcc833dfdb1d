"""SuperMinHash signatures (Ertl, 2017) and LSH band keys.

Each element of a set generates its own permutation of the signature slots, and assigns the slot at
rank j a candidate value in [j, j + 1). Each slot keeps its minimum candidate. As in MinHash, two
sets match in a slot with probability equal to their Jaccard similarity. However, one element rarely
supplies the minimum for two slots, which reduces the variance by up to half.
"""

import numpy as np

from firmwatch.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

MAX_SLOTS = 255

# A candidate value packs its rank into the top byte and its fraction into the remaining bits.
_FRACTION_BITS = 56
_EMPTY_SLOT = np.uint64(2**64 - 1)


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Return a signature of ``num_slots`` values for each set of hashes, one per row.

    Runs a Fisher-Yates shuffle for all elements at once, one rank at a time. A set exits early once
    all its slots are filled, since later ranks only yield larger values. Large sets exit after rank 0.
    """
    signatures = np.full((len(sets.lengths), num_slots), _EMPTY_SLOT)
    elements, set_indices = sets.values, sets.owners
    for rank in range(num_slots):
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_indices = rank + (
            (random_bits & 0xFFFFFFFF) * (num_slots - rank) >> 32
        ).view(np.int64)
        if rank == 0:
            slots = swap_indices
        else:
            if rank == 1:
                permutations = np.tile(
                    np.arange(num_slots, dtype=np.uint8), len(elements)
                )
                offsets = np.arange(len(elements)) * num_slots
                permutations[offsets + slots] = 0
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        candidates = random_bits >> 64 - _FRACTION_BITS | rank << _FRACTION_BITS
        np.minimum.at(signatures.ravel(), set_indices * num_slots + slots, candidates)

        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
        if not is_active.any():
            break
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        slots = slots[is_active]
        if rank > 0:
            offsets = offsets[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> Ragged:
    """Split each signature into equal-sized bands and return a 64-bit key per band."""
    num_signatures, num_slots = signatures.shape
    slot_hashes = mix64(
        signatures + np.arange(num_slots, dtype=np.uint64) * GOLDEN_GAMMA
    )
    keys = slot_hashes.reshape(num_signatures * num_bands, num_slots // num_bands).sum(
        axis=1
    )
    return Ragged(keys.view(np.int64), np.arange(num_signatures + 1) * num_bands)
