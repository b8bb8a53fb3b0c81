"""Document-level toxicity scoring with bag-of-subwords embeddings trained on labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, desc, lit, log, when

from tillsight.llm import ragged
from tillsight.llm.corpus import sample_labelled_documents
from tillsight.llm.subwords import Examples, SubwordBags, SubwordClassifier
from tillsight.llm.tasks import map_batches, prepare_workers, text_slices
from tillsight.plans.lineage import materialize

MAX_TRAINING_ROWS = 20_000
MAX_NGRAMS = 4096
TOXICITY_THRESHOLD = 0.3
# A text has four times as many n-grams as characters, so use smaller chunks than usual.
_CHUNK_BYTES = 2**20
_EXAMPLES_PER_BATCH = 256
# An n-gram is dense in a text if it occurs more than once per this many words.
_DENSE_WORDS = 250
# Critical value of a single G statistic at p = 0.01.
_MIN_G_STATISTIC = 6.63


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_ngrams: int = MAX_NGRAMS,
) -> SubwordClassifier:
    """Train a classifier for the ``toxic`` label on the full text of at most ``max_rows`` labelled documents.

    Spark selects the ``max_ngrams`` n-grams most associated with the label and counts them in each text; only
    those counts are collected for training, regardless of text length. Null labels are ignored and null texts
    are treated as empty. With too few examples for any n-gram to be significant, scores stay near the base rate.
    """
    sample = materialize(
        sample_labelled_documents(documents, labels, "toxic", max_rows)
    )
    vocabulary, evidence = _select_top_ngrams(sample, max_ngrams)

    def vectorize_batch(batch: pa.RecordBatch) -> dict:
        bags = SubwordBags(batch["text"])
        rows, ngram_indices, counts = bags.counts(vocabulary)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        return {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "label": batch["label"],
            "places": ragged.to_binary(ngram_indices, offsets),
            "shares": ragged.to_binary(
                (counts / bags.words.sizes[rows]).astype(np.float32), offsets
            ),
        }

    schema = "doc_id long, label int, places binary, shares binary"
    bags = (
        map_batches(sample, vectorize_batch, schema, _CHUNK_BYTES)
        .toArrow()
        .sort_by("doc_id")
    )
    return SubwordClassifier.train(
        vocabulary,
        evidence,
        list(map(_to_examples, bags.to_batches(_EXAMPLES_PER_BATCH))),
    )


def _to_examples(bags: pa.RecordBatch) -> Examples:
    indices, offsets = ragged.from_binary(bags["places"], np.int32)
    return Examples(
        bags["label"].to_numpy(),
        offsets,
        indices,
        ragged.from_binary(bags["shares"], np.float32)[0],
    )


def _select_top_ngrams(
    sample: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most associated with the label, along with their evidence scores.

    The score is the sum of two G statistics: one for presence, which can occur by chance in any long text,
    and one for dense occurrence.
    """

    def count_document_frequencies(batch: pa.RecordBatch) -> dict:
        bags = SubwordBags(batch["text"])
        ngrams = pc.unique(bags.grams).to_numpy()
        rows, ngram_indices, counts = bags.counts(ngrams)
        is_toxic = batch["label"].to_numpy()[rows] == 1
        is_dense = counts * _DENSE_WORDS > bags.words.sizes[rows]
        masks = {
            "any": slice(None),
            "any_toxic": is_toxic,
            "dense": is_dense,
            "dense_toxic": is_dense & is_toxic,
        }
        return {"gram": ngrams} | {
            name: np.bincount(ngram_indices[mask], minlength=len(ngrams))
            for name, mask in masks.items()
        }

    def log_likelihood(num_toxic: Column, num_docs: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / num_docs)).otherwise(0)
            for n in (num_toxic, num_docs - num_toxic)
        )

    def g_statistic(kind: str) -> Column:
        num_docs = F.sum(kind)
        num_toxic = F.sum(f"{kind}_toxic")
        split_loglik = log_likelihood(num_toxic, num_docs) + log_likelihood(
            total_toxic - num_toxic, total_docs - num_docs
        )
        return 2 * (split_loglik - log_likelihood(total_toxic, total_docs))

    total_docs, total_toxic = map(
        lit, sample.agg(count("*"), count_if(col("label") == 1)).first()
    )
    schema = "gram long, any long, any_toxic long, dense long, dense_toxic long"
    top_ngrams = (
        map_batches(sample, count_document_frequencies, schema, _CHUNK_BYTES)
        .groupBy("gram")
        .agg((g_statistic("any") + g_statistic("dense")).alias("evidence"))
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "gram")
        .limit(max_ngrams)
        .toArrow()
    )
    return top_ngrams["gram"].to_numpy(), top_ngrams["evidence"].to_numpy()


def toxicity_score(documents: DataFrame, model: SubwordClassifier) -> Column:
    """Return the probability that each row's full ``text`` is toxic. No other column is used.

    Null and empty texts get the same score as a text with no n-grams in the model's vocabulary.
    """
    prepare_workers(documents.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.scores(texts[chunk])
                    for chunk in text_slices(texts, _CHUNK_BYTES)
                ]
            )
        )

    return score(documents["text"])


def drop_toxic(
    documents: DataFrame,
    model: SubwordClassifier,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return documents.filter(toxicity_score(documents, model) < threshold)
