"""Pre-tokenization and caching, so that each distinct piece of a corpus is encoded once.

Most tokenizers never let a token cross certain boundaries, such as the end of a word. Texts are
split at these boundaries into pieces, which repeat often, and a text's token ids are the
concatenated ids of its pieces.
"""

from collections.abc import Callable, Iterable
from itertools import islice, product

import numpy as np
import pyarrow as pa

from footfall.llm.ragged import Ragged, utf8_bytes

# Token ids are little-endian 32-bit integers, both in arrays and when serialised.
ID_TYPE = np.dtype("<i4")

# Longer pieces are rare, so they are not cached.
_MAX_CACHED_PIECE_LENGTH = 24

# Samples of each character class that tokenizers distinguish, and separators to put between them.
_PROBE_WORDS = ("a", "Zé", "7", "'s", ".", "-x", "世")
_PROBE_SEPARATORS = ("", " ", "  ", "\n", "\n\n", " \n ", "\t", "\r\n", "\u00a0 ")

# Every character classified as whitespace in any Unicode version.
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_WHITE_SPACE.append("\u180e".encode())
_MULTIBYTE_SPACE_SUFFIXES = [
    space[-2] * 256 + space[-1] for space in _WHITE_SPACE if len(space) > 1
]


def pretokenize(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into pieces; return all pieces in order and the index of each text's first one.

    Texts are split where whitespace begins, and between a letter and one of ``!"#$%&'()*+,-./``.
    """
    text_bytes = utf8_bytes(texts)
    prev_byte = text_bytes.values[:-1]
    byte = text_bytes.values[1:]
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    follows_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_boundary[1:-1] = follows_letter & (byte >= ord("!")) & (byte <= ord("/"))

    spaces = np.flatnonzero(
        ((byte == ord(" ")) | (byte == ord("\n"))) & (prev_byte > ord(" "))
    )
    suffixes = (
        text_bytes.values[spaces - 1].astype(np.uint16) * 256
        + text_bytes.values[spaces]
    )
    is_boundary[spaces[~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)] + 1] = True
    is_boundary[text_bytes.offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(text_bytes.values)
    pieces = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
    return pieces, np.searchsorted(boundaries, text_bytes.offsets)


class PieceEncoder:
    """Encodes blocks of texts, calling ``encode`` only for pieces that are not cached.

    The cache holds about ``capacity`` pieces, at roughly 200 bytes each.

    Falls back to encoding whole texts if splitting a probe text changes its token ids, for example
    because the tokenizer adds a prefix space or merges line breaks with punctuation.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Ragged],
        added_tokens: Iterable[str],
        capacity: int,
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}
        probe = "".join(
            map("".join, product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS))
        )
        probe += "".join(f"a{token}a {token} a" for token in added_tokens)
        pieces, _ = pretokenize(pa.array([probe], pa.large_string()))
        self.cuts_texts = np.array_equal(
            encode(pieces.to_pylist()).values, encode([probe]).values
        )

    def __call__(self, texts: pa.LargeStringArray) -> Ragged:
        """Return the token ids of each text."""
        if not self.cuts_texts:
            return self._encode(texts.to_pylist())
        pieces, piece_offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        piece_ids = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes = utf8_bytes(
            pa.array(piece_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return Ragged(
            id_bytes.values.view(ID_TYPE),
            id_bytes.offsets[piece_offsets] // ID_TYPE.itemsize,
        )

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent pieces tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        piece_ids = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(piece_ids) if ids is None]
        encoded = self._encode([pieces[i] for i in cache_misses]).to_binary()
        for i, ids in zip(cache_misses, encoded.to_numpy(zero_copy_only=False)):
            piece_ids[i] = ids
            if len(pieces[i]) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[pieces[i]] = ids
        return piece_ids
