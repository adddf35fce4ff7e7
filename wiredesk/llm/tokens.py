"""Token counting with a unigram model, using Viterbi segmentation over a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows it. The distinct pre-tokens in each chunk of
texts are therefore stored in tries, and each node's forward score is computed once. A text's token count is the
sum of the counts at the terminal nodes of its pre-tokens.
"""

import os
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.llm.texts import sizes_to_offsets, chunks, code_points, concat_ranges

# SentencePiece vocabularies represent a space with this character.
SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_UNKNOWN_PENALTY = 10.0

# Each distinct pre-token is segmented once per chunk of this size. The chunk is buffered as compact symbol IDs.
_CHUNK_BYTES = 1 << 23

# Pre-tokenize and build tries in slices of about this many characters so the arrays fit in the CPU cache.
_SLICE_CHARACTERS = 1 << 16

# Each trie level costs one iteration, so long pre-tokens are batched together into larger tries.
_LONG_PRE_TOKEN = 64
_DEEP_TRIE_CHARACTERS = 1 << 21


def load_vocabulary(model_file: str | None = None) -> dict[str, float]:
    """Load a SentencePiece model's pieces and their log-probabilities, by default from ``$TOKENIZER_DIR``.

    Unigram models store log-probabilities. BPE models only rank their pieces, so probabilities are estimated with
    Zipf's law; counts then match a unigram tokenizer with that vocabulary and only approximate the BPE counts.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(weights / weights.sum()).tolist()
    return dict(zip(model.id_to_piece(piece_ids), scores))


def _slice_by_length(lengths: np.ndarray | list[int], target_chars: int) -> list[slice]:
    """Group consecutive strings of the given lengths into slices of about ``target_chars`` characters."""
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // target_chars, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(lengths)])
    ]


class PrefixTrie:
    """A trie of distinct, sorted pre-tokens, built from their concatenated symbols and their lengths.

    The root is node 0. Other nodes are numbered breadth-first, and ``levels`` holds the offset of each level.
    ``parents`` and ``symbols`` are indexed by node. ``terminals`` holds the node at which each pre-token ends.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        # Each pre-token adds nodes starting at the first position where it differs from the previous pre-token.
        offsets = sizes_to_offsets(lengths)
        depths = concat_ranges(0, lengths)
        previous_length = np.repeat(np.append(0, lengths[:-1]), lengths)
        previous_symbols = symbols[np.arange(len(symbols)) - previous_length]
        mismatch_counts = sizes_to_offsets(
            (depths >= previous_length) | (symbols != previous_symbols)
        )
        positions = np.flatnonzero(
            mismatch_counts[1:] > np.repeat(mismatch_counts[offsets[:-1]], lengths)
        )

        # A node's parent is the nearest preceding node one level up.
        keys = np.sort(depths[positions] << 32 | positions)
        positions = keys & 2**32 - 1
        self.parents = np.append(0, np.searchsorted(keys, keys - 2**32))
        self.symbols = np.append(0, symbols[positions])
        self.levels = 1 + np.searchsorted(keys, np.arange(lengths.max() + 1) << 32)
        position_to_node = np.zeros(len(symbols), np.int64)
        position_to_node[positions] = np.arange(1, len(positions) + 1)
        self.terminals = position_to_node[offsets[1:] - 1]


class UnigramModel:
    """A vocabulary as numeric lookup tables. Characters map to symbol IDs; unknown ones share an ID per UTF-8 length."""

    def __init__(self, vocabulary: Mapping[str, float]):
        alphabet = sorted(set("".join(vocabulary)))
        char_to_symbol = {char: symbol for symbol, char in enumerate(alphabet, 4)}
        self._base = len(alphabet) + 4
        unk_score = min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY
        self._tokens_alone = np.array(
            [1, 2, 3, 4] + [1 if c in vocabulary else len(c.encode()) for c in alphabet]
        )

        # Map code points to symbol IDs. The last entry covers all higher code points.
        known_codes = [ord(char) for char in alphabet]
        extra_bytes = np.digitize(
            np.arange(max([0xFFFF, *known_codes]) + 2), [0x80, 0x800, 0x10000]
        )
        self._symbols = extra_bytes.astype(np.min_scalar_type(self._base))
        self._symbols[known_codes] = list(char_to_symbol.values())
        self._symbols[ord(" ")] = self._symbols[ord(SPACE)]

        # Pieces are matched right to left, extending a suffix one symbol at a time. Symbols take the lowest suffix IDs.
        suffixes = sorted(
            {piece[start:] for piece in vocabulary for start in range(len(piece) - 1)}
        )
        suffix_ids = char_to_symbol | {
            suffix: i for i, suffix in enumerate(suffixes, self._base)
        }
        self._steps = pd.Index(
            [suffix_ids[s[1:]] * self._base + suffix_ids[s[0]] for s in suffixes],
            dtype=np.int64,
        )
        self._scores = np.array(
            [unk_score] * 4
            + [vocabulary.get(c, unk_score) for c in alphabet]
            + [vocabulary.get(s, np.nan) for s in suffixes]
        )

        self._adjacent = np.zeros(self._base**2 // 8 + 1, np.uint8)
        for first, second in {
            pair for piece in vocabulary for pair in pairwise(piece) if "\0" not in pair
        }:
            bit = suffix_ids[first] * self._base + suffix_ids[second]
            self._adjacent[bit >> 3] |= 1 << (bit & 7)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        if not texts:
            return np.zeros(0, np.int64)
        batches = _slice_by_length([len(text) for text in texts], _SLICE_CHARACTERS)
        pre_tokens, offsets = zip(
            *[self._pre_tokens(texts[batch]) for batch in batches]
        )
        encoded = pa.chunked_array(pre_tokens).dictionary_encode().chunks
        counts = self._pre_token_counts(encoded[-1].dictionary)

        # Skip each text's first pre-token, which is the zero separating it from the previous text.
        totals = []
        for chunk, text_offsets in zip(encoded, offsets, strict=True):
            cumulative_counts = sizes_to_offsets(counts.take(chunk.indices))
            totals.append(
                cumulative_counts[text_offsets[1:]]
                - cumulative_counts[text_offsets[:-1] + 1]
            )
        return np.concatenate(totals)

    def _pre_tokens(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a binary array of symbol IDs, and each text's offset into that array."""
        codes, offsets = code_points([text and " " + text for text in texts])
        symbols = self._symbols.take(codes, mode="clip")
        splits = self._cuts(symbols)
        buffers = [None, pa.py_buffer(splits * symbols.itemsize), pa.py_buffer(symbols)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ), np.searchsorted(splits, offsets)

    def _pre_token_counts(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each distinct pre-token, building one trie per slice of the sorted input."""
        order = pc.sort_indices(pre_tokens).to_numpy()
        lengths = pc.binary_length(pre_tokens).to_numpy() // self._symbols.itemsize
        is_long = lengths[order] > _LONG_PRE_TOKEN
        counts = np.zeros(len(pre_tokens), np.int64)
        for group, target_chars in (order[~is_long], _SLICE_CHARACTERS), (
            order[is_long],
            _DEEP_TRIE_CHARACTERS,
        ):
            for batch in _slice_by_length(lengths[group], target_chars):
                indices = group[batch]
                sizes = lengths[group[batch]]
                symbols = np.frombuffer(
                    pre_tokens.take(indices).buffers()[2],
                    self._symbols.dtype,
                    sizes.sum(),
                )
                counts[indices] = self._terminal_counts(PrefixTrie(symbols, sizes))
        return counts

    def _cuts(self, symbols: np.ndarray) -> np.ndarray:
        """Return pre-token start offsets. Every segmentation splits between symbols that are never adjacent in a piece."""
        pairs = symbols[:-1].astype(np.int64) * self._base + symbols[1:]
        adjacent = self._adjacent.take(pairs >> 3) >> (pairs.astype(np.uint8) & 7) & 1
        return np.append(0, np.flatnonzero(adjacent == 0) + 1)

    def _last_pieces(
        self, trie: PrefixTrie
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end node, predecessor node and score of each piece that can end a prefix, longest first."""
        nodes = np.arange(1, len(trie.parents))
        prev_nodes = trie.parents[1:]
        suffix_ids = trie.symbols[1:]
        matches = []
        while len(nodes):
            scores = self._scores[suffix_ids]
            pieces = np.flatnonzero(~np.isnan(scores))
            matches.append((nodes[pieces], prev_nodes[pieces], scores[pieces]))
            transitions = self._steps.get_indexer(
                suffix_ids * self._base + trie.symbols[prev_nodes]
            )
            active = np.flatnonzero((transitions >= 0) & (prev_nodes > 0))
            nodes = nodes[active]
            prev_nodes = trie.parents[prev_nodes[active]]
            suffix_ids = self._base + transitions[active]
        nodes, prev_nodes, scores = map(np.concatenate, zip(*reversed(matches)))
        order = np.argsort(nodes, kind="stable")
        return nodes[order], prev_nodes[order], scores[order]

    def _terminal_counts(self, trie: PrefixTrie) -> np.ndarray:
        """Return the length of each pre-token's best segmentation, computing forward scores level by level."""
        nodes, prev_nodes, scores = self._last_pieces(trie)
        offsets = sizes_to_offsets(np.bincount(nodes))
        levels = list(pairwise(trie.levels.tolist()))
        forward = np.zeros(len(trie.parents))
        for start, end in levels:
            pieces = slice(offsets[start], offsets[end])
            path_scores = forward[prev_nodes[pieces]] + scores[pieces]
            forward[start:end] = np.maximum.reduceat(
                path_scores, offsets[start:end] - pieces.start
            )

        best_pieces = np.flatnonzero(forward[prev_nodes] + scores == forward[nodes])
        backpointers = np.append(
            0, prev_nodes[best_pieces[np.diff(nodes[best_pieces], prepend=0) > 0]]
        )
        counts = np.where(
            backpointers == trie.parents, self._tokens_alone[trie.symbols], 1
        )
        counts[0] = 0
        for start, end in levels:
            counts[start:end] += counts[backpointers[start:end]]
        return counts[trie.terminals]


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Add an ``n_tokens`` column with the length of the most probable segmentation of each row's full ``text``.

    A space is prepended to the text and no other normalization is applied. Out-of-vocabulary characters fall back to
    one token per UTF-8 byte. Score ties go to the longer final piece. Null and empty texts have 0 tokens, and
    duplicate rows get the same count. No shuffle is required.
    """
    model = UnigramModel(vocabulary)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches, _CHUNK_BYTES):
            yield pa.array(model.count(texts))

    return docs.withColumn("n_tokens", count(F.col("text").cast("string")))
