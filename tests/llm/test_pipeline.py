import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, read_rows
from tests.support import arrow_table, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(folder, docs: list[dict], benchmark_items: list[tuple]) -> str:
    extra_columns = "".join(
        f", {name} string"
        for name in (
            *CONFLICTING_COLUMNS,
            "score",
            "n_dropped",
            "leaks",
            "n_tokens",
            "cluster_id",
        )
    )
    pq.write_table(
        arrow_table(docs, DOCUMENTS_SCHEMA + extra_columns),
        folder / "documents.parquet",
    )
    pq.write_table(
        arrow_table(benchmark_items, "item_id bigint, text string"),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture
def passages(small_data) -> list[str]:
    """Return 100-word English passages with no words in common."""
    texts = [
        row["text"] for row in read_rows(small_data, "documents") if row["lang"] == "en"
    ]
    words = list(
        dict.fromkeys(
            word for text in texts for word in text.lower().split() if word.isalpha()
        )
    )
    return [" ".join(words[start : start + 100]) for start in range(0, 2000, 100)]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, passages):
    footer, benchmark_text, original, *unique_texts = passages
    texts = {
        0: None,
        1: "",
        2: "404 ?!",
        3: "чужой язык",
        4: original,
        5: original,
        6: f"{original} the",
    }
    texts |= {
        7: f"{unique_texts[0]} {benchmark_text}",
        8: unique_texts[1],
        30: footer,
    } | {n: f"{unique_texts[n - 8]}\n{footer}" for n in range(10, 20)}
    docs = [
        {
            "doc_id": n,
            "text": text,
            "lang": None if n in (3, 8) else "en",
            "n_chars": len(text or ""),
            "score": "mine",
        }
        for n, text in [*texts.items(), (8, unique_texts[1])]
    ]
    folder = write_corpus(tmp_path, docs, [(1, benchmark_text)])

    docs_df, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        filtered_df = spark.read.parquet(f"{folder}/{name}")
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = sorted(
            doc_id
            for (doc_id,) in rows(
                docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
            )
        )
        docs_df = filtered_df
    assert removed_ids == {
        "language_id": [0, 1, 2, 3],
        "line_dedup": [30],
        "near_dedup": [5, 6, 8],
        "decontamination": [7],
    }

    expected_texts = {n: texts[n] for n in (4, 8, 10)} | {
        n: unique_texts[n - 8] for n in range(11, 20)
    }
    expected = [(n, text, len(text), "mine") for n, text in expected_texts.items()]
    assert (
        sorted(rows(docs_df.select("doc_id", "text", "n_chars", "score"))) == expected
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    ) == sorted(expected_texts)


def test_empty_corpus_yields_no_sequences_and_rerun_skips_completed_stages(
    spark, tmp_path, output, monkeypatch
):
    folder = write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, folder, output).isEmpty()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert "sequence_id" in corpus_pipeline.run(spark, folder, output).columns
