"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the document columns. ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.llm.decontamination import drop_contaminated
from wiredesk.llm.language import filter_by_language, train_language_filter
from wiredesk.llm.lines import drop_repeated_lines
from wiredesk.llm.near_duplicates import drop_near_duplicates
from wiredesk.llm.queries import BOILERPLATE_MIN_DOCUMENTS, pack_documents, read_table
from wiredesk.session import build_session
from wiredesk.storage.folders import Folder, OwnedFolder
from wiredesk.storage.scratch import work_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language filter on the labelled documents and keep the documents in a recognised language.

    Drops texts that are null, contain no letters or match no language. A null or incorrect ``lang`` label
    alone does not cause a document to be dropped.
    """
    return filter_by_language(docs, train_language_filter(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more rows, keeping the first occurrence, and update ``n_chars``.

    Drops documents that become blank as a result. Texts that were already null or blank are left unchanged.
    """
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row")),
        BOILERPLATE_MIN_DOCUMENTS,
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    should_keep = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return cleaned.filter(should_keep).select(row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact copies and near-duplicates, keeping one row per cluster (lowest ``doc_id``).

    Rows with a null text or a null ``doc_id`` are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into sequences. A null or empty text yields a row with no sequence assigned."""
    return pack_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to the documents. Each result is written as Parquet and read by the next stage.

    Tables are written to ``output`` if given, otherwise to a new directory in the shared folder. Rerunning with
    the same ``output`` resumes an interrupted run.
    """
    output_dir = Folder(spark, output or work_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.exists(f"{name}.parquet"):
            staging_dir = OwnedFolder(spark, output_dir.path, "unfinished")
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            output_dir.move(staging_dir.name, f"{name}.parquet")
        docs = read_table(spark, output_dir.path, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for a table per stage; stages that are complete there are not run again",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    args = parser.parse_args()
    run(build_session(args.local), args.tables, args.output)


if __name__ == "__main__":
    main()
