"""Hashing of whole arrays of integers, inside tasks."""

import numpy as np

# The increment and the two multipliers of SplitMix64.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """64 well-mixed bits for each unsigned 64-bit value, independent from stream to stream."""
    bits = values + np.uint64((stream + 1) * _INCREMENT % 2**64)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    bits ^= bits >> 31
    return bits
