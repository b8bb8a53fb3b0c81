"""Character n-gram features and a fastText-style classifier that averages their embeddings (Joulin et al., 2017)."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm import ragged
from tillsight.llm.adam import Adam
from tillsight.llm.words import combine_hashes, split_words

_SHORTEST, _LONGEST = 3, 6
_DIMENSIONS = 8
_STEPS, _RATE, _PENALTY = 300, 0.2, 0.002


class SubwordBags:
    """Character 3- to 6-grams of each word, after lowercasing, trimming punctuation and adding boundary markers.

    ``grams`` holds the n-gram hashes of each distinct word, and ``word_of`` holds the matching word indices.
    """

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts)
        normalised = pc.ascii_trim(
            pc.utf8_lower(self.words.distinct), string.punctuation
        )
        padded = "".join(
            f" {word} " for word in normalised.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        char_to_word = ragged.parent_indices(
            ragged.sizes_to_offsets(pc.utf8_length(normalised).to_numpy() + 2)
        ).astype(np.int32)
        ngrams, word_ids, hashes = [], [], code_points
        for shift in range(1, _LONGEST):
            hashes = combine_hashes(hashes[:-1], code_points[shift:])
            if shift + 1 >= _SHORTEST:
                within_word = char_to_word[:-shift] == char_to_word[shift:]
                ngrams.append(hashes[within_word].view(np.int64))
                word_ids.append(char_to_word[shift:][within_word])
        self.grams = np.concatenate(ngrams)
        self.word_of = np.concatenate(word_ids)

    def places_in(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and vocabulary index of each in-vocabulary n-gram."""
        vocab_ids = (
            pc.index_in(self.grams, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        return self.word_of[vocab_ids >= 0], vocab_ids[vocab_ids >= 0]

    def counts(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count in-vocabulary n-grams per text, returning sorted text indices, vocabulary indices and counts."""
        word_ids, vocab_ids = self.places_in(vocabulary)
        sizes = np.bincount(word_ids, minlength=len(self.words.distinct))
        ngram_indices = ragged.ranges(
            ragged.sizes_to_offsets(sizes)[self.words.codes], sizes[self.words.codes]
        )
        packed_keys = np.repeat(
            ragged.parent_indices(self.words.bounds) << 32, sizes[self.words.codes]
        )
        packed_keys += vocab_ids[np.argsort(word_ids, kind="stable")][ngram_indices]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return packed_keys >> 32, packed_keys.astype(np.int32), counts


@dataclass(frozen=True)
class Examples:
    """A labelled batch, as ragged arrays of vocabulary indices (``places``) and n-gram counts per word (``shares``)."""

    labels: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    shares: np.ndarray


# One empty pseudo-example per label keeps the fit well defined when there is no training data.
_PSEUDO_EXAMPLES = Examples(
    np.array([0, 1]), np.zeros(3, int), np.zeros(0, int), np.zeros(0)
)


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier over mean word embeddings, where each word is the sum of its n-gram embeddings.

    Out-of-vocabulary n-grams map to the zero vector. An unseen word still shares most of its n-grams with
    its spelling variants.
    """

    vocabulary: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        bags = SubwordBags(texts)
        words, (word_ids, vocab_ids) = bags.words, bags.places_in(self.vocabulary)
        word_margins = np.bincount(
            word_ids, self._margins()[vocab_ids], len(words.distinct)
        )
        return self._chances(
            ragged.segment_sums(word_margins[words.codes], words.bounds)
            / np.maximum(words.sizes, 1)
        )

    def _margins(self) -> np.ndarray:
        """Reduce each n-gram to a scalar margin for label 1, since averaging commutes with the output layer."""
        return self.vectors @ (self.output[1] - self.output[0])

    def _chances(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - margins))

    @classmethod
    def train(
        cls,
        vocabulary: np.ndarray,
        importances: np.ndarray,
        batches: Sequence[Examples],
    ) -> "SubwordClassifier":
        """Jointly fit the embeddings and output layer with cross-entropy loss.

        Embedding norms are penalised more heavily for n-grams with lower ``importances``, which favours the few
        n-grams that predict many labels over the many that fit a single example.
        """
        output = np.random.default_rng(0).normal(size=(2, _DIMENSIONS))
        model = cls(
            vocabulary, np.zeros((len(vocabulary), _DIMENSIONS)), output, np.zeros(2)
        )
        class_signs = np.array([-1, 1])
        penalties = _PENALTY * (importances.max(initial=0) / importances) ** 2
        optimiser = Adam([model.vectors, model.output, model.bias])
        for step in range(_STEPS):
            margins = model._margins()
            d_margins = 0.0
            d_bias = 0.0
            for batch in (*batches, _PSEUDO_EXAMPLES):
                vocab_ids = batch.places.astype(np.intp)
                errors = (
                    model._chances(
                        ragged.segment_sums(
                            margins[vocab_ids] * batch.shares, batch.bounds
                        )
                    )
                    - batch.labels
                )
                d_margins += np.bincount(
                    vocab_ids,
                    np.repeat(errors, np.diff(batch.bounds)) * batch.shares,
                    len(vocabulary),
                )
                d_bias += errors.sum()
            shrinkage = penalties / (np.linalg.norm(model.vectors, axis=1) + 0.01)
            gradients = [
                np.outer(d_margins, class_signs @ model.output)
                + shrinkage[:, None] * model.vectors,
                np.outer(class_signs, d_margins @ model.vectors)
                + _PENALTY * model.output,
                class_signs * d_bias,
            ]
            optimiser.step(gradients, _RATE * (1 - step / _STEPS))
        return model
