"""NumPy helpers that convert text to code points, word hashes and shingles within a task, in bounded chunks."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd number with evenly mixed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Zero padding after the last text in a chunk, so lookaheads up to this length need no bounds check.
LOOKAHEAD = 8

_CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 256

# Words are hashed one position at a time up to this length; any remaining characters take one extra pass.
_HEAD_CHARACTERS = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for each ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def chunks(
    batches: Iterator[pa.Array], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield whole texts in order, about ``chunk_bytes`` at a time. Nulls become empty and invalid bytes become U+FFFD."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch).fill_null(0).to_numpy() + _BYTES_PER_ROW,
            dtype=np.int64,
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes, prepend=-1))
        raw = batch.cast(pa.large_binary())
        for start, end in pairwise([*starts, len(batch)]):
            yield [
                text.decode(errors="replace") if text else ""
                for text in raw[start:end].to_pylist()
            ]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a zero before each text, and the text offsets including those zeros."""
    joined = "\0" + "\0".join(texts) + "\0" * LOOKAHEAD
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def recode(codes: np.ndarray, encode_char: Callable[[str], int]) -> np.ndarray:
    """Map each character through ``encode_char``, which is called once per distinct character."""
    alphabet = [*range(128), *np.unique(codes[codes >= 128]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [encode_char(chr(code)) for code in alphabet]
    return lookup.take(codes)


def _word_character_code(char: str) -> int:
    is_word_char = char.isalnum() or unicodedata.category(char)[0] == "M"
    return ord(char.lower()[0]) if is_word_char else 0


def _sum_positional_hashes(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, character) pairs."""
    # Sort by length so the words that reach a given position form a trailing slice, hashed in one vectorized step.
    head_lengths = np.minimum(lengths, _HEAD_CHARACTERS).astype(np.uint8)
    order = np.argsort(head_lengths, kind="stable")
    sorted_starts = starts[order]
    sorted_sums = np.zeros(len(order), np.uint64)
    for pos, first in enumerate(np.cumsum(np.bincount(head_lengths))[:-1].tolist()):
        sorted_sums[first:] += mix64(
            codes[pos:].take(sorted_starts[first:]) | np.uint64(pos << 21)
        )
    sums = np.empty_like(sorted_sums)
    sums[order] = sorted_sums

    long_idx = np.flatnonzero(lengths > _HEAD_CHARACTERS)
    tail_lengths = lengths[long_idx] - _HEAD_CHARACTERS
    keys = (
        concat_ranges(_HEAD_CHARACTERS, tail_lengths) << 21
        | codes[concat_ranges(starts[long_idx] + _HEAD_CHARACTERS, tail_lengths)]
    )
    sums[long_idx] += np.add.reduceat(
        mix64(keys.view(np.uint64)), sizes_to_offsets(tail_lengths)[:-1]
    )
    return sums


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the word count of each text.

    A word is a lowercased run of letters, digits and combining marks in any script.
    """
    codes, offsets = code_points(texts)
    codes = recode(codes, _word_character_code)
    is_word_char = codes != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return _sum_positional_hashes(codes, starts, lengths), np.diff(
        np.searchsorted(starts, offsets)
    )


def shingle_hashes(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each ``width``-word shingle, in order, and the shingle count of each text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    hashes, n_words = word_hashes(texts)
    offsets = sizes_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = hashes
    rolling = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling *= GOLDEN_GAMMA
        rolling += padded[shift : shift + len(rolling)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return mix64(rolling[concat_ranges(offsets[:-1], n_shingles)]), n_shingles


def shingle_bags(
    texts: list[str], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, counts and text indices of each text's distinct shingles, in text order."""
    shingles, n_shingles = shingle_hashes(texts, width)
    for start, end in pairwise(sizes_to_offsets(n_shingles).tolist()):
        shingles[start:end].sort()
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    first_idx = np.flatnonzero(is_first)
    return (
        shingles[first_idx],
        np.diff(first_idx, append=len(shingles)),
        text_idx[first_idx],
    )
