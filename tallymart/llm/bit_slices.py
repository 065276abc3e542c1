"""Bit-sliced Hamming distances within fingerprint buckets, at 64 comparisons per machine word.

The fingerprints are stored as bit planes: plane b holds bit b of every fingerprint. Comparing one
fingerprint with a block of 64 takes one XOR per plane. The results are accumulated in bit-sliced
counters, with one plane per counter bit.
"""

import numpy as np

from tallymart.llm.arrays import concat_ranges, split_by_weight

_WORD_BITS = 64
_ALL_ONES = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant first."""
    word_bytes = words.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(word_bytes, bitorder="little").reshape(-1, _WORD_BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _WORD_BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _compare(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block that are set in `lane_masks`.

    Returns the comparison index and lane of every match. The counters are biased to overflow
    exactly when a distance exceeds `radius`, which clears the lane.
    """
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_ONES * np.uint64(bias >> d & 1)) for d in range(width)
    ]
    active = np.arange(len(probes))
    for bit in range(0, _WORD_BITS, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ -(probes >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder processes two planes at once and produces a single carry.
        parity = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ parity,
            diff_a & diff_b | counters[0] & parity,
        )
        for d in range(1, width):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            candidates = np.flatnonzero(lane_masks)
            state = (active, probes, blocks, lane_masks, *counters)
            active, probes, blocks, lane_masks, *counters = (
                column[candidates] for column in state
            )
            if not len(active):
                break
    matched, lanes = np.nonzero(unpack_bits(lane_masks))
    return active[matched], lanes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths to each set's smallest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def cluster(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its bucket."""
    count = len(fingerprints)
    planes = _to_bit_planes(fingerprints)
    roots = np.arange(count)
    positions = np.arange(count)
    sizes = np.diff(bucket_starts, append=count)
    ends = np.repeat(bucket_starts + sizes, sizes)
    # Each fingerprint is compared with those that follow it in its bucket.
    first_block = (positions + 1) // _WORD_BITS
    block_counts = np.where(
        positions + 1 < ends, (ends - 1) // _WORD_BITS - first_block + 1, 0
    )
    for batch in split_by_weight(block_counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(positions[batch], block_counts[batch])
        blocks = concat_ranges(first_block[batch], block_counts[batch])
        skip_low = np.maximum(probes + 1 - blocks * _WORD_BITS, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * _WORD_BITS - ends[probes], 0).astype(
            np.uint64
        )
        lane_masks = _ALL_ONES << skip_low & _ALL_ONES >> skip_high
        matched, lanes = _compare(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        _union_sets(roots, probes[matched], blocks[matched] * _WORD_BITS + lanes)
    return roots
