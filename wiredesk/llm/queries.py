"""Queries that run each operator with production settings on ``documents``, ``embeddings``, ``pages`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.llm.decontamination import find_leaks
from wiredesk.llm.embeddings import near_duplicate_vectors
from wiredesk.llm.joins import join_lookup, literal_table
from wiredesk.llm.language import identify_languages, train_language_filter
from wiredesk.llm.licenses import find_licenses
from wiredesk.llm.lines import drop_repeated_lines
from wiredesk.llm.near_duplicates import near_duplicate_classes
from wiredesk.llm.packing import pack_sequences
from wiredesk.llm.tokens import count_tokens, load_vocabulary
from wiredesk.llm.urls import ALLOW, BLOCK, filter_urls
from wiredesk.llm.wrappers import extract_main_text

# A line that appears in at least this many documents is boilerplate.
BOILERPLATE_MIN_DOCUMENTS = 10

# (verdict, host, path)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# DuckDB reference queries for the results that can be expressed in SQL.
BOILERPLATE_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
common AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_filter(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and the SHA-256 of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=False)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``licenses`` as an SPDX expression (null if none) and its highest containment score."""
    docs = read_table(spark, data_dir, "documents")
    matches = (
        find_licenses(docs)
        .groupBy("doc_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("license")), " AND ").alias(
                "licenses"
            ),
            F.count("*").alias("n_licenses"),
            F.max("containment").alias("containment"),
        )
    )
    joined = join_lookup(
        docs.select("doc_id"),
        matches,
        "doc_id",
        "left",
        payload_bytes=F.length("licenses"),
    )
    return joined.fillna(0, "n_licenses")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count of each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    ).select("doc_id", "n_tokens")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9 and its connected component."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rules = literal_table(spark, URL_RULES, ["verdict", "host", "path"])
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and highest-containment item."""
    docs = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    containments = F.col("leaks.containment")
    best_match = F.get(
        "leaks",
        F.array_position(containments, F.array_max(containments)).cast("int") - 1,
    )
    return docs.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["containment"].alias("containment"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Count tokens and pack documents (``doc_id``, ``text``, ``source``), separating exact duplicates."""
    with_counts = count_tokens(docs, load_vocabulary())
    return pack_sequences(with_counts.withColumn("cluster_id", F.xxhash64("text")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, separating exact and near duplicates. Returns one row per piece.

    Documents with a null ID use the hash of their text as a surrogate key for duplicate detection.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", doc_key.alias("member")
    )
    clusters = near_duplicate_classes(
        docs.select(F.col("member").alias("doc_id"), "text")
    )
    duplicates = (
        clusters.filter(~F.col("kept"))
        .select(F.col("doc_id").alias("member"), "class_id")
        .distinct()
    )
    with_counts = join_lookup(
        count_tokens(docs, load_vocabulary()).drop("text"), duplicates, "member", "left"
    )
    return pack_sequences(
        with_counts.withColumn("cluster_id", F.coalesce("class_id", "member"))
    )
