from __future__ import annotations

from pyspark.sql.functions import col, length

import corpus_pipeline
from adledger.llm import queries
from adledger.llm.staging import materialize
from adledger.sources.frames import create_local_df
from tests.llm.corpora import (
    create_corpus_df,
    mutate_text,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)

# Synthetic test data; not a real credential.
SECRET = 'token = "0123456789abcdef0123456789abcdef"'
QUESTION = generate_text(900, 20)


def write_tables(spark, directory, docs_df, labels):
    docs_df.write.parquet(f"{directory}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    create_local_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )


def test_each_stage_drops_or_transforms_expected_documents(spark, tmp_path):
    def generate_junk_text(seed: int) -> str:
        return generate_text(seed, 80).upper().replace(" ", "!! ")

    rows = [
        (n, generate_text(n, 200) if n % 4 else generate_junk_text(n))
        for n in range(80)
    ]
    rows += [
        (100, generate_junk_text(100)),
        (101, mutate_text(generate_text(1, 200), 0, 2)),
        (102, generate_text(2, 200)),
    ]
    rows += [
        (103, f"{generate_text(103, 90)} {QUESTION}"),
        (104, f"{generate_text(104, 200)} {SECRET}"),
        *edge_case_rows(generate_text(105, 90)),
    ]
    docs_df = create_corpus_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    write_tables(spark, tmp_path, docs_df, [(n, int(n % 4 > 0)) for n in range(80)])

    dropped_ids_by_stage = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        dropped_ids = set(collect_row_counts(previous_df, "doc_id")) - set(
            collect_row_counts(docs_df, "doc_id")
        )
        dropped_ids_by_stage.append(
            {doc_id for (doc_id,) in dropped_ids if doc_id in range(200)}
        )
    assert dropped_ids_by_stage == [
        {*range(0, 80, 4), 100},
        {101, 102},
        {103},
        set(),
        set(),
    ]

    decoded_col = (
        queries.standard_tokenizer(spark)
        .decode(col("ids"))
        .cast("string")
        .alias("decoded")
    )
    redacted_text = f'{generate_text(104, 200)} [REDACTED]"'
    assert collect_row_counts(
        docs_df.filter("doc_id = 104"), "text", decoded_col, "n_chars"
    ) == {(redacted_text, redacted_text, len(redacted_text)): 1}


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, create_corpus_df(spark, []), [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["ids", "n_tokens"] and result_df.count() == 0
