"""Bit packing for fixed-width integers.

A block of 64 integers fills exactly ``bit_width`` little-endian 64-bit words, least significant
bits first. All blocks share one layout, so each NumPy step processes one lane across all blocks.
"""

import numpy as np

BLOCK_LENGTH = 64

_WORD_DTYPE = np.dtype("<u8")


def min_bit_width(max_value: int) -> int:
    """Return the minimum bit width that can represent every integer from 0 to ``max_value``."""
    return max(1, max_value.bit_length())


def block_bytes(bit_width):
    """Return the size in bytes of a packed block. ``bit_width`` may be an integer or a column."""
    return bit_width * _WORD_DTYPE.itemsize


def pack_blocks(values: np.ndarray, bit_width: int) -> bytes:
    """Pack integers of up to 31 bits, zero-padding the last block."""
    if values.min(initial=0) < 0 or int(values.max(initial=0)) >> bit_width:
        raise ValueError(f"Some values do not fit into {bit_width} bits.")
    blocks = np.pad(values, (0, -len(values) % BLOCK_LENGTH)).reshape(-1, BLOCK_LENGTH)
    words = np.zeros((bit_width, len(blocks)), _WORD_DTYPE)
    for lane_idx, lane in enumerate(blocks.T.astype(_WORD_DTYPE, order="C")):
        word_idx, shift = divmod(lane_idx * bit_width, 64)
        words[word_idx] |= lane << shift
        if shift + bit_width > 64:
            words[word_idx + 1] |= lane >> (64 - shift)
    return np.ascontiguousarray(words.T).tobytes()


def unpack_blocks(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack all integers from a buffer of complete blocks."""
    words = np.ascontiguousarray(
        np.frombuffer(data, _WORD_DTYPE).reshape(-1, bit_width).T
    )
    lanes = np.empty((BLOCK_LENGTH, words.shape[1]), "<i4")
    for lane_idx in range(BLOCK_LENGTH):
        word_idx, shift = divmod(lane_idx * bit_width, 64)
        lane = words[word_idx] >> shift
        if shift + bit_width > 64:
            lane |= words[word_idx + 1] << (64 - shift)
        lanes[lane_idx] = lane & (2**bit_width - 1)
    return lanes.T.ravel()
