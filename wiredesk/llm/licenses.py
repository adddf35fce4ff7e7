"""License detection: MinHash LSH retrieves candidate templates, and exact shingle containment verifies them.

A notice is a small fraction of its document, so whole-text signatures would never collide. Documents are therefore
hashed as short overlapping windows, and templates as pieces of the same length. Uses only built-in Spark functions.
"""

import math
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiredesk.llm.joins import join_lookup, assign_block, literal_table
from wiredesk.llm.notices import STANDARD_NOTICES
from wiredesk.storage.scratch import materialize

# Number of template pieces whose band keys fit in a broadcast. A larger catalogue is searched in multiple scans,
# which is much cheaper than shuffling the band keys of every window.
PIECES_PER_SCAN = 10_000

_WORD = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: windows hold ``window`` shingles of ``shingle_words`` words and start every ``stride`` shingles.

    ``miss`` bounds the false negative rate for a template piece with half of its shingles in the text.
    Shingles are short in order to match short notices such as "all rights reserved".
    """

    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    rows_per_band: int = 1
    miss: float = 1e-4

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("windows must cover every shingle: 0 < stride <= window")

    @property
    def bands(self) -> int:
        """Number of bands needed to satisfy ``miss``, regardless of where the shared shingles occur in the text.

        A band is guaranteed to collide if, in every row, one shared shingle has the minimum hash of both the piece
        and a window containing it. These events are mutually exclusive across shingles, so their probabilities add.
        """
        collision_prob = min(
            math.ceil(size / 2) / (self.window + size - 1) ** self.rows_per_band
            for size in range(1, self.window + 1)
        )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def shingle(self, start: Column) -> list[Column]:
        """Return one column per word of the shingle at ``start``, with nulls past the end of the text."""
        return [F.get("words", start + offset) for offset in range(self.shingle_words)]

    def starts(self, df: DataFrame, step: int = 1) -> DataFrame:
        """Replace ``text`` with its tokenized ``words`` and emit a row with a ``start`` every ``step`` shingles."""
        words = F.regexp_extract_all(
            F.lower(F.col("text").cast("string")), F.lit(_WORD), 0
        )
        last_start = F.array_size("words") - self.shingle_words
        starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(step)))
        return (
            df.withColumn("words", words)
            .drop("text")
            .withColumn("start", F.explode(starts))
        )

    def keys(
        self, df: DataFrame, hashes: list[Column], *passthrough_cols: str
    ) -> DataFrame:
        """Explode each row into one row per band, with a MinHash ``key`` computed from the shingle ``hashes``."""
        hash_cols = [f"hash_{i}" for i in range(len(hashes))]
        seeds = [random.Random(band).getrandbits(62) for band in range(self.bands)]
        min_hashes = [
            F.least(
                F.lit(2**63 - 1),
                *[
                    F.xxhash64(F.col(name).bitwiseXOR(F.col("seed") + row))
                    for name in hash_cols
                ],
            )
            for row in range(self.rows_per_band)
        ]
        return (
            df.select(
                *passthrough_cols,
                *[value.alias(name) for name, value in zip(hash_cols, hashes)],
            )
            .withColumn("seed", F.explode(F.lit(seeds)))
            .select(*passthrough_cols, F.xxhash64(*min_hashes).alias("key"))
        )


def standard_templates(spark: SparkSession) -> DataFrame:
    return literal_table(spark, STANDARD_NOTICES, ["license", "family", "text"])


def _template_shingles(templates_df: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return the distinct shingles of each ``template``, split in order into window-sized pieces."""
    template_id = F.xxhash64("license", "family", "text").alias("template")
    words = banding.shingle(F.col("start"))
    by_template = Window.partitionBy("template")
    return (
        banding.starts(
            templates_df.select(template_id, "license", "family", "text").dropna(
                subset="license"
            )
        )
        .groupBy(
            "template", "license", "family", F.concat_ws(" ", *words).alias("shingle")
        )
        .agg(F.min("start").alias("start"), F.min(F.xxhash64(*words)).alias("hash"))
        .withColumn(
            "piece",
            F.floor(
                (F.row_number().over(by_template.orderBy("start")) - 1) / banding.window
            ),
        )
        .withColumn("size", F.count("*").over(by_template))
    )


def _candidates(
    docs_df: DataFrame,
    shingles_df: DataFrame,
    min_containment: float,
    banding: BandingConfig,
) -> DataFrame:
    """Return the ``candidates`` for each ``doc_id``: templates with enough pieces colliding with its windows.

    A match may be missing up to ``1 - min_containment`` of the template's shingles. Pieces missing more than half
    of their shingles then account for at most twice that fraction, and all other pieces are expected to collide.
    """
    pieces_df = shingles_df.groupBy("template", "size", "piece").agg(
        F.collect_list("hash").alias("hashes")
    )
    pieces_df = pieces_df.withColumn("weight", F.size("hashes"))
    piece_hashes = [
        F.get("hashes", F.lit(i) % F.col("weight")) for i in range(banding.window)
    ]
    index_df = banding.keys(
        pieces_df, piece_hashes, "template", "size", "piece", "weight"
    )
    window_hashes = [
        F.xxhash64(*banding.shingle(F.col("start") + i)) for i in range(banding.window)
    ]
    probes_df = banding.keys(
        banding.starts(docs_df, banding.stride), window_hashes, "doc_id"
    )
    n_scans = max(1, math.ceil(pieces_df.count() / PIECES_PER_SCAN))
    shards = [
        index_df.filter(assign_block(F.struct("template", "piece"), n_scans) == scan)
        for scan in range(n_scans)
    ]
    hits = [
        materialize(
            join_lookup(probes_df, df, "key", spread_by="doc_id").drop("key").distinct()
        )
        for df in shards
    ]
    return (
        reduce(DataFrame.union, hits)
        .groupBy("doc_id", "template", "size")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= F.floor((2 * min_containment - 1) * F.col("size")))
        .groupBy("doc_id")
        .agg(F.collect_list("template").alias("candidates"))
    )


def find_licenses(
    docs_df: DataFrame,
    templates_df: DataFrame | None = None,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with its ``containment`` and ``first_word``.

    Containment is the fraction of a template's distinct shingles found in the text, ignoring case and punctuation.
    ``first_word`` is the zero-based word offset of the first matching shingle. ``templates_df`` needs ``license``,
    ``family`` and ``text`` columns. Only the highest containment per family is reported, including ties; a null
    family defaults to the license.

    Null, empty or too short texts and templates never match, and rows with a null ``doc_id`` or ``license``
    are dropped. Rows with the same ``doc_id`` are treated as one document.
    """
    docs_df = docs_df.select("doc_id", "text").dropna(subset="doc_id")
    templates_df = (
        standard_templates(docs_df.sparkSession)
        if templates_df is None
        else templates_df
    )
    shingles_df = materialize(_template_shingles(templates_df, banding))
    candidates_df = _candidates(docs_df, shingles_df, min_containment, banding)

    candidate_docs_df = join_lookup(
        docs_df, candidates_df, "doc_id", payload_bytes=8 * F.size("candidates")
    )
    shingle = F.concat_ws(" ", *banding.shingle(F.col("start"))).alias("shingle")
    doc_shingles_df = banding.starts(candidate_docs_df).select(
        "doc_id", "candidates", "start", shingle
    )
    lookup_df = shingles_df.select(
        "shingle",
        "template",
        "license",
        F.coalesce("family", "license").alias("family"),
        "size",
    )
    payload_bytes = F.octet_length(F.concat("shingle", "license", "family"))
    return (
        join_lookup(
            doc_shingles_df,
            lookup_df,
            "shingle",
            payload_bytes=payload_bytes,
            spread_by="doc_id",
        )
        .filter(F.array_contains("candidates", F.col("template")))
        .groupBy("doc_id", "family", "license", "template", "size")
        .agg(
            (F.count_distinct("shingle") / F.col("size")).alias("containment"),
            F.min("start").alias("start"),
        )
        .filter(F.col("containment") >= min_containment)
        .withColumn(
            "best", F.max("containment").over(Window.partitionBy("doc_id", "family"))
        )
        .filter(F.col("containment") == F.col("best"))
        .groupBy("doc_id", "license")
        .agg(
            F.max("containment").alias("containment"),
            F.min("start").alias("first_word"),
        )
    )
