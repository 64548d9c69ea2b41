import corpus_pipeline
from staycast.sources.tables import local_table, write_tables
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.support import read_output_table


def write_corpus(spark, data_dir: str, rows, labels, benchmark_items) -> None:
    write_tables(
        data_dir,
        documents=documents(spark, rows, clashing=True).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        labels=local_table(spark, labels, "doc_id bigint, quality int"),
        benchmark=local_table(spark, benchmark_items, "item_id bigint, text string"),
    )


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, out_dir):
    clean_docs = {
        n: f"{generate_text(n, 80)}\n{generate_text(n + 1000, 60)}" for n in range(60)
    } | {60: generate_text(60, 30_000)}
    # Synthetic low-quality documents: clean text with symbols after every word.
    low_quality_docs = {
        n: generate_text(n, 100).replace(" ", "$$$ ") for n in range(100, 130)
    }
    benchmark_text = generate_text(5000, 40)
    shared_line = clean_docs[1].split("\n")[1]
    injected_docs = {
        200: clean_docs[0],
        201: f"{generate_text(201, 70)}\n{shared_line}",
        202: clean_docs[60] + " too",
    }
    injected_docs |= {
        203: f"{generate_text(203, 50)} {benchmark_text} {generate_text(204, 50)}",
        204: None,
        205: "",
    }
    rows = [
        *(clean_docs | low_quality_docs | injected_docs).items(),
        (2, clean_docs[2]),
        (None, generate_text(300, 90)),
    ]
    labels = [
        (n, int(n not in low_quality_docs))
        for n in (*clean_docs, *low_quality_docs, 204, 205)
    ]
    write_corpus(spark, str(tmp_path), rows, labels, [(1, benchmark_text)])

    corpus_pipeline.run_pipeline(spark, str(tmp_path), out_dir)

    *filtered_dfs, packed_df = (
        read_output_table(spark, out_dir, name) for name, _ in corpus_pipeline.STAGES
    )
    ids = [
        {doc_id for doc_id, _ in rows},
        *({row.doc_id for row in df.collect()} for df in (*filtered_dfs, packed_df)),
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(low_quality_docs),
        {200},
        {202, 205},
        {203},
        set(),
    ]
    assert all(
        df.columns == ["doc_id", "text", *CLASHING_COLUMNS, "n_chars"]
        for df in filtered_dfs
    )
    final_rows = collect_sorted_rows(
        filtered_dfs[-1].filter("doc_id < 204"), "doc_id", "text", "n_chars"
    )
    assert final_rows == [
        (n, text, len(text))
        for n, text in (clean_docs | {201: generate_text(201, 70)}).items()
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
