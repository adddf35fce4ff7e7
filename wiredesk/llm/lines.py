"""Cross-document line deduplication, using Bloom filters to keep unique lines out of the shuffle.

Each task builds a seen-once and a seen-twice filter of line keys. The filters are merged per segment, and a key
seen once on both sides of a merge is marked as seen twice. Only lines in the merged seen-twice filter are
counted exactly. These are blocked Bloom filters: a key sets one bit in each of the four bytes of a single word.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wiredesk.llm.joins import join_lookup
from wiredesk.storage.scratch import materialize

# The seen-twice filter is folded to at most this many words (64 MB) before it is broadcast. A higher fill ratio
# causes more false positives, which the exact count then removes.
MAX_BROADCAST_WORDS = 1 << 24

_SEGMENT_BITS = 16
_KEYS_PER_WORD = 2
_KEYS_PER_FILTER = 1 << 21
_KEYS_PER_LOOKUP = 1 << 12
_SEGMENTS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "words": pa.binary(),
        "once": pa.binary(),
        "twice": pa.binary(),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "key": pa.binary(),
        "at": pa.list_(pa.int32()),
    }
)


def _keys(text: pa.BinaryScalar) -> dict[bytes, list[int]]:
    """Map each non-empty normalized line to its line numbers. Operates on bytes, so only ASCII is lowercased."""
    line_numbers = defaultdict(list)
    for line_number, line in enumerate(text.as_py().lower().split(b"\n")):
        if key := line.strip():
            line_numbers[key].append(line_number)
    return line_numbers


def _word_index(hashes: np.ndarray, n_words: int) -> np.ndarray:
    return (hashes >> np.uint64(12)).view(np.int64) & (n_words - 1)


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    low_bits = hashes.astype(np.uint32)
    return sum(
        np.uint32(1 << 8 * byte) << (low_bits >> 3 * byte & 7) for byte in range(4)
    )


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _build_bloom_filters(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's seen-once and seen-twice filters as sparse segments that omit empty words."""
    hash_iter = (
        xxh3_64_intdigest(key)
        for batch in batches
        for text in batch["text"]
        for key in _keys(text)
    )
    while len(chunk := np.fromiter(islice(hash_iter, _KEYS_PER_FILTER), np.uint64)):
        hashes, counts = np.unique(chunk, return_counts=True)
        word_indices, inverse = np.unique(
            _word_index(hashes, n_words), return_inverse=True
        )
        seen_once, seen_twice = np.zeros((2, len(word_indices)), np.uint32)
        np.bitwise_or.at(seen_once, inverse, _bit_mask(hashes))
        np.bitwise_or.at(seen_twice, inverse[counts > 1], _bit_mask(hashes[counts > 1]))
        segments, starts = np.unique(word_indices >> _SEGMENT_BITS, return_index=True)
        columns = [
            np.split(values, starts[1:])
            for values in (word_indices.astype(np.uint16), seen_once, seen_twice)
        ]
        yield pa.record_batch(
            [segments, *([part.tobytes() for part in column] for column in columns)],
            _SEGMENTS_SCHEMA,
        )


def _merge_segment(partial_filters: pa.Table) -> pa.Table:
    """Merge the partial filters of one segment and return the non-zero words of the seen-twice filter."""
    seen_once, seen_twice = np.zeros((2, 1 << _SEGMENT_BITS), np.uint32)
    for row in zip(
        partial_filters["words"], partial_filters["once"], partial_filters["twice"]
    ):
        word_indices, new_once, new_twice = map(
            np.frombuffer, (value.as_py() for value in row), ("u2", "u4", "u4")
        )
        common_bits = seen_once[word_indices] & new_once
        may_contain_key = common_bits.view(np.uint8).reshape(-1, 4).all(axis=1)
        seen_twice[word_indices] |= new_twice | common_bits * may_contain_key
        seen_once[word_indices] |= new_once
    word_indices = np.flatnonzero(seen_twice)
    segment_offset = partial_filters["segment"][0].as_py() << _SEGMENT_BITS
    return pa.table(
        {
            "word": segment_offset + word_indices,
            "bits": seen_twice[word_indices].view(np.int32),
        }
    )


def _build_seen_twice_filter(texts_df: DataFrame, n_lines: int) -> np.ndarray:
    """Build the filter of keys that occur in two or more documents.

    The seen-once filter grows with the input, so it is never collected to the driver.
    """
    n_words = _next_power_of_two(n_lines // _KEYS_PER_WORD)
    partial_filters_df = texts_df.select("text").mapInArrow(
        lambda batches: _build_bloom_filters(batches, n_words),
        "segment long, words binary, once binary, twice binary",
    )
    words_df = materialize(
        partial_filters_df.groupBy("segment").applyInArrow(
            _merge_segment, "word long, bits int"
        )
    )
    folded_filter = np.zeros(
        min(_next_power_of_two(2 * words_df.count()), n_words, MAX_BROADCAST_WORDS),
        np.int32,
    )
    folded_index = (
        F.col("word").bitwiseAND(len(folded_filter) - 1).cast("int").alias("place")
    )
    nonzero_words = (
        words_df.groupBy(folded_index).agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    folded_filter[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return folded_filter.view(np.uint32)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def find_repeated_line_candidates(
    docs_df: DataFrame, expected_lines: int | None = None
) -> DataFrame:
    """Return a row per ``doc`` and candidate duplicate line, with its SHA-256 ``key`` and line numbers (``at``).

    ``expected_lines`` sizes the filters and avoids an extra scan to count lines. There are no false negatives.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(_text_or_empty()).alias("version"),
        _text_or_empty().cast("binary").alias("text"),
    )
    if expected_lines is None:
        n_newlines = F.octet_length(_text_or_empty()) - F.octet_length(
            F.replace(_text_or_empty(), F.lit("\n"))
        )
        expected_lines = docs_df.agg(F.sum(n_newlines + 1)).first()[0] or 0
    seen_twice_bc = docs_df.sparkSession.sparkContext.broadcast(
        _build_seen_twice_filter(texts_df, expected_lines)
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = (
            (doc_id, version, key, positions)
            for batch in batches
            for doc_id, version, text in zip(
                batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"]
            )
            for key, positions in _keys(text).items()
        )
        while rows := list(islice(row_iter, _KEYS_PER_LOOKUP)):
            hashes = np.array(
                [xxh3_64_intdigest(key) for _, _, key, _ in rows], np.uint64
            )
            missing_bits = (
                _bit_mask(hashes)
                & ~seen_twice_bc.value[_word_index(hashes, len(seen_twice_bc.value))]
            )
            if candidates := [rows[i] for i in np.flatnonzero(missing_bits == 0)]:
                doc_ids, versions, keys, line_numbers = zip(*candidates)
                digests = [hashlib.sha256(key).digest() for key in keys]
                yield pa.record_batch(
                    [doc_ids, versions, digests, line_numbers], _CANDIDATES_SCHEMA
                )

    candidates_df = texts_df.mapInArrow(
        probe_filter, "doc_id long, version long, key binary, at array<int>"
    )
    return candidates_df.select(F.struct("doc_id", "version").alias("doc"), "key", "at")


def drop_repeated_lines(
    docs_df: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    expected_lines: int | None = None,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` rows from ``text``, keeping every row.

    Lines are split on ``\\n`` and compared by a normalized key, with ASCII whitespace trimmed and ASCII letters
    lowercased. Blank lines are always kept. ``keep_first`` also keeps a key's first occurrence in the document
    with the smallest ``doc_id`` (nulls first). Adds ``n_lines`` (the original line count) and ``n_dropped``.

    A null or empty text counts as one blank line and is unchanged; a text with all lines removed becomes empty.
    Each row counts as a document, so duplicate rows are counted separately and receive the same edits.
    """
    if min_documents < 2:
        raise ValueError("a line needs at least two documents to be a repeat")
    candidates_df = materialize(find_repeated_line_candidates(docs_df, expected_lines))
    duplicate_keys_df = candidates_df.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc").alias("first")
    )
    duplicate_keys_df = duplicate_keys_df.filter(F.col("n") >= min_documents).select(
        "key", *["first"] * keep_first
    )
    matches_df = join_lookup(
        candidates_df, duplicate_keys_df, "key", payload_bytes=64, spread_by="doc"
    )
    if keep_first:
        drop_indices = F.when(
            F.col("doc") == F.col("first"), F.slice("at", 2, F.size("at"))
        ).otherwise(F.col("at"))
        matches_df = matches_df.withColumn("at", drop_indices)
    edits_df = matches_df.groupBy("doc").agg(
        F.flatten(F.collect_set("at")).alias("dropped")
    )

    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_or_empty()).alias("version"),
    )
    keyed_df = docs_df.select(doc_key.alias("doc"), F.struct("*").alias("row"))
    keyed_df = join_lookup(
        keyed_df, edits_df, "doc", "left", payload_bytes=32 + 4 * F.size("dropped")
    )
    original_text = F.col("row.text").cast("string")
    keyed_df = keyed_df.withColumn(
        "lines", F.split(F.coalesce(original_text, F.lit("")), "\n")
    )
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    cleaned_text = F.array_join(
        F.transform(keep_indices, lambda i: F.col("lines")[i]), "\n"
    )
    is_unchanged = F.col("dropped").isNull()
    updated_row = (
        F.col("row")
        .withField("text", F.when(is_unchanged, original_text).otherwise(cleaned_text))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField(
            "n_dropped",
            F.when(is_unchanged, 0).otherwise(F.size("dropped")).cast("long"),
        )
    )
    return keyed_df.select(updated_row.alias("row")).select("row.*")
