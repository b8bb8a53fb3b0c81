"""Queries that run the text operators on a directory of corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tillsight.llm.chat import format_conversations
from tillsight.llm.corpus import (
    in_fold,
    empty_if_null,
    read_table,
    resolve_tokenizer_path,
    extract_words,
)
from tillsight.llm.exact_dedup import mark_exact_duplicates
from tillsight.llm.lm_scoring import score_documents
from tillsight.llm.near_dedup import near_duplicate_groups
from tillsight.llm.packing import pack, tokenize_into_pieces
from tillsight.llm.piece_encoding import decode_ids, encode_texts
from tillsight.llm.piece_model import PieceModel
from tillsight.llm.quality import evaluate_quality, learn_quality_rules
from tillsight.llm.substring_dedup import remove_repeated_passages
from tillsight.llm.subwords import SubwordClassifier
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.toxicity import (
    TOXICITY_THRESHOLD,
    toxicity_score,
    train_toxicity_model,
)

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# (number of folds, held-out fold index) for each model.
TOXICITY_TEST_FOLD = (4, 2)
LANGUAGE_TEST_FOLD = (10, 0)


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's placement in 4,096-token sequences, with a checksum of its token IDs."""
    chunks_df = tokenize_into_pieces(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return per-document word counts and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_words = array_join(extract_words(empty_if_null("text")), " ")
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical row for its text. State is persisted in ``output_dir`` for the next run."""
    marked_df = mark_exact_duplicates(
        spark, f"{data_dir}/documents.parquet", output_dir
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and evaluate every document against them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated_df = evaluate_quality(
        documents, learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def piece_encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and return its token IDs and a hash of the decoded text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_texts(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2(decode_ids(col("ids"), model), 256).alias("decoded_sha256"),
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """Train a toxicity model on the labelled documents outside the test fold."""
    return train_toxicity_model(documents, labels.filter(~in_fold(*TOXICITY_TEST_FOLD)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity_score(
        documents, toxicity_model(documents, read_table(spark, data_dir, "labels"))
    )
    scored_df = documents.select(
        "doc_id", in_fold(*TOXICITY_TEST_FOLD).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and return each document's log10 probability."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(*LANGUAGE_TEST_FOLD)
    )


def token_count_trees(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's token count and the segment tree used to update it after edits."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
