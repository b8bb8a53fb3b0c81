"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files tillsight.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous stage. Its result is checkpointed as Parquet in the shared
directory and read back, so losing an executor only requires recomputing part of one stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillsight.llm.corpus import pack_other_columns, read_table
from tillsight.llm.exact_dedup import drop_exact_duplicates
from tillsight.llm.near_dedup import drop_near_duplicates
from tillsight.llm.queries import build_packing_manifest, toxicity_model
from tillsight.llm.substring_dedup import remove_repeated_passages
from tillsight.llm.toxicity import drop_toxic
from tillsight.plans.lineage import materialize_to_parquet
from tillsight.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` for modified documents, and drop any that lose all words."""
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", pack_other_columns(docs, "text").alias("row"))
    )
    is_unchanged = col("n_removed") == 0
    row = col("row")
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, row["n_chars"]).otherwise(length("text"))
        )
    filtered_df = cleaned_df.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    ).select("text", row.alias("row"))
    return (
        filtered_df.select("text", "row.*")
        .select(pack_other_columns(docs).alias("row"))
        .select("row.*")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that maps each document chunk to its position in a training sequence."""
    return build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the place of every piece")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
