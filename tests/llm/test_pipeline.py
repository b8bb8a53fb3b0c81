from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    words,
)
from tests.llm.test_toxicity import generate_toxic_text
from tillsight.plans.lineage import materialize_to_parquet


def write_corpus(spark, data_dir, rows, labels):
    docs_df = create_documents_df(
        spark, rows, (*CONFLICTING_COLUMNS, "kept", "n_words")
    ).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    toxic_texts = {
        doc_id: generate_toxic_text(doc_id, "blorghead") for doc_id in range(100, 130)
    }
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(200, 300)}
    passage = generate_text(7, 60)
    duplicate_texts = {
        **{doc_id: generate_text(8, 80) for doc_id in (400, 401)},
        **{500: generate_text(9, 100), 501: generate_text(9, 104)},
        **{
            600: f"{generate_text(10, 70)} {passage}",
            601: f"{passage}\n{generate_text(11, 70)}",
            602: passage,
        },
    }
    labels = [
        (doc_id, int(doc_id in toxic_texts))
        for doc_id in [*toxic_texts, *clean_texts][10:]
    ]
    docs_df = write_corpus(
        spark,
        tmp_path,
        [
            *(toxic_texts | clean_texts | duplicate_texts).items(),
            *make_edge_case_rows(5000),
        ],
        labels,
    )

    removed_ids, expected_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_to_parquet(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == expected_dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            }
        )
    # Exact deduplication treats null and empty text as equal, and drops one copy of the duplicated row.
    assert removed_ids == [set(toxic_texts), {400, 0, -7}, {501}, {602}]
    remaining_docs = {row.doc_id: row for row in docs_df.collect()}
    assert all(
        remaining_docs[doc_id].text == text for doc_id, text in clean_texts.items()
    )
    assert (words(remaining_docs[600].text), remaining_docs[601].text) == (
        words(generate_text(10, 70)),
        generate_text(11, 70),
    )
    assert all(row.n_chars == len(row.text) for row in remaining_docs.values())
    assert {
        row.doc_id
        for row in corpus_pipeline.packing(spark, docs_df, str(tmp_path)).collect()
    } == set(remaining_docs)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "sequence_id" in result_df.columns
