"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are stored by slot,
with one bit per language, so the bitwise AND of three slots gives a mask of the languages that match an n-gram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.llm.texts import GOLDEN_GAMMA, LOOKAHEAD, chunks, code_points, recode
from wiredesk.storage.scratch import materialize

UNDETERMINED = "und"

# At MAX_SLOT_BITS, the filter takes 2 MB per eight languages, up to 64 MB in total.
MAX_LANGUAGES = 256
MAX_SLOT_BITS = 21

_ORDERS = (2, 3, 4)
_PROBE_SHIFTS = (43, 22, 1)
_CHUNK_BYTES = 1 << 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True, eq=False)
class LanguageFilter:
    """Bit-sliced Bloom filters, where bit ``i % 8`` of ``slices[i // 8, slot]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        fill_ratios = [
            np.bincount(row, minlength=256) @ _BITS_OF_BYTE / len(row)
            for row in self.slices
        ]
        return np.ravel(fill_ratios)[: len(self.languages)] ** len(_PROBE_SHIFTS)


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _hash_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes (one row per order, one column per letter) and the letter count of each text.

    A letter's n-grams start one character before it and are truncated at the end of its word.
    """
    codes, offsets = code_points(texts)
    codes = recode(codes, _letter_code)
    letter_indices = np.flatnonzero(codes[:-LOOKAHEAD] != 0)
    state = codes[letter_indices - 1] * GOLDEN_GAMMA
    in_word = True
    ngrams = []
    for order in range(2, max(_ORDERS) + 1):
        next_codes = codes[order - 2 :].take(letter_indices) * in_word
        in_word = next_codes != 0
        state = (state + next_codes + np.uint64(1)) * GOLDEN_GAMMA
        state ^= state >> np.uint64(32)
        if order in _ORDERS:
            ngrams.append(state)
    return (np.stack(ngrams) * GOLDEN_GAMMA).view(np.int64), np.diff(
        np.searchsorted(letter_indices, offsets)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            examples = batch["text"].filter(pc.equal(batch["language"], language))
            for texts in chunks([examples], 16 * _CHUNK_BYTES):
                ngrams, counts = np.unique(_hash_ngrams(texts)[0], return_counts=True)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _build_profiles(
    examples_df: DataFrame, min_share: float, min_ratio: float
) -> DataFrame:
    """Return the n-grams (``gram``) that meet both frequency thresholds for each ``language``."""
    partial_counts_df = examples_df.mapInArrow(
        _count_ngrams, "language int, gram long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts_df.groupBy("language").sum("n").collect())
    total = F.lit([float(totals.get(i, 1)) for i in range(max(totals, default=0) + 1)])[
        F.col("language")
    ]
    return (
        counts_df.withColumn("share", F.col("n") / total)
        .filter(F.col("share") >= min_share)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_ratio * F.col("top_share"))
    )


def train_language_filter(
    labelled_df: DataFrame,
    examples_per_language: int = 5_000,
    min_share: float = 5e-6,
    min_ratio: float = 0.25,
    slot_bits: int = MAX_SLOT_BITS,
) -> LanguageFilter:
    """Train the filter on the ``text`` and ``lang`` columns. Rows where either is null contribute no n-grams.

    Languages with more than ``examples_per_language`` rows are downsampled to about that many by text hash, and
    examples are deduplicated. An n-gram is added to a language's filter if its relative frequency is at least
    ``min_share``, which bounds the number of n-grams, and at least ``min_ratio`` times its highest frequency in
    any language, which excludes quotations and foreign boilerplate.
    """
    if not 0 < slot_bits <= MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must be between 1 and {MAX_SLOT_BITS}")
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna(subset="lang")
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages = tuple(language for language, _ in lang_counts)
    slices = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    if not languages:
        return LanguageFilter(languages, slices)

    lang_index = F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
    sample_rate = F.lit([examples_per_language / count for _, count in lang_counts])[
        lang_index
    ]
    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64("text"), F.lit(2**48)) < sample_rate * 2**48
    ).distinct()
    profiles_df = _build_profiles(
        sample_df.select(lang_index.alias("language"), "text"), min_share, min_ratio
    )
    slots = F.array(
        *[
            F.shiftright("gram", shift).bitwiseAND(slices.shape[1] - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    nonzero_slots = (
        profiles_df.select("language", F.explode(slots).alias("slot"))
        .groupBy(
            F.shiftright("language", 3).alias("row"),
            F.col("slot").cast("int").alias("slot"),
        )
        .agg(F.bit_or(F.expr("shiftleft(1, language % 8)")).alias("bits"))
        .toArrow()
    )
    slices[nonzero_slots["row"].to_numpy(), nonzero_slots["slot"].to_numpy()] = (
        nonzero_slots["bits"].to_numpy()
    )
    return LanguageFilter(languages, slices)


def _popcounts(
    slices: np.ndarray, ngrams: np.ndarray, n_letters: np.ndarray
) -> np.ndarray:
    """Count the n-grams of each text that match each language's filter."""
    probes = [(ngrams >> shift) & (slices.shape[1] - 1) for shift in _PROBE_SHIFTS]
    bin_offsets = np.repeat(np.arange(len(n_letters)) * 256, n_letters)
    counts = []
    for row in slices:
        masks = reduce(np.bitwise_and, (row.take(slots) for slots in probes))
        histograms = np.bincount(
            (bin_offsets + masks).ravel(), minlength=256 * len(n_letters)
        )
        counts.append(histograms.reshape(-1, 256) @ _BITS_OF_BYTE)
    return np.hstack(counts)


def _predict_language(docs_df: DataFrame, model: LanguageFilter) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    slices_bc = docs_df.sparkSession.sparkContext.broadcast(model.slices)
    labels = [*model.languages, UNDETERMINED]
    fp_rates = model.false_positive_rates()

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches, _CHUNK_BYTES):
            ngrams, n_letters = _hash_ngrams(texts)
            hits = _popcounts(slices_bc.value, ngrams, n_letters)[:, : len(fp_rates)]
            hit_rates = hits / np.maximum(len(ngrams) * n_letters, 1)[:, None]
            scores = (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-12)
            predictions = pa.array(labels).take(
                np.where(n_letters > 0, scores.argmax(axis=1), len(labels) - 1)
            )
            yield pa.StructArray.from_arrays(
                [predictions, pa.array(scores.max(axis=1).clip(0, 1))],
                ["lang_pred", "score"],
            )

    return predict(F.col("text").cast("string"))


def identify_languages(docs_df: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from each row's full ``text`` without a shuffle.

    A language's score is the fraction of the text's n-grams that match its filter, corrected for the expected
    false positive rate and rescaled to [0, 1]. The highest-scoring language is predicted, with ties broken by most
    training examples, then by name. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the model has no languages. Duplicate rows get the same prediction.
    """
    prediction = _predict_language(docs_df, model)
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageFilter,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: all trained) and scores at least ``min_score``.

    Null texts and texts without letters are always dropped. If the model has no languages, no prediction is
    possible and all other rows are kept. Rows are returned unchanged.
    """
    if not model.languages:
        return docs_df.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    prediction = _predict_language(docs_df, model)
    allowed_languages = [
        lang
        for lang in (model.languages if wanted is None else wanted)
        if lang != UNDETERMINED
    ]
    return docs_df.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
