"""A conditional random field for word-level language identification, using affix, n-gram and lexicon features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydesk.llm.arrays import lengths_to_offsets, concat_ranges
from tallydesk.llm.crf import forward_backward
from tallydesk.llm.words import ByteClass, Words, hash_ngrams, suffix_lengths, mix64

MAYBE_LETTER = ByteClass(rb"[A-Za-z\x80-\xFF]")
GRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (2, 3, 4)
FEATURE_BUCKETS = 2**17
# Exclude rarer words from the lexicon so that training also sees out-of-vocabulary words.
LEXICON_MIN_COUNT = 4

TRAINING_STEPS = 60
SPANS_PER_STEP = 400
SPANS_PER_SEQUENCE = 8
MEAN_SPAN_WORDS = 16
LEARNING_RATE = 0.3


def extract_words_with_letters(texts: pa.LargeStringArray) -> Words:
    """Return the lowercased words that contain at least one letter."""
    words = Words.split(texts, MAYBE_LETTER)
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    codes = lowercased.indices.to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(lowercased.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[codes]
    return Words(
        lowercased.dictionary,
        codes[has_letter],
        lengths_to_offsets(has_letter)[words.bounds],
    )


@dataclass(frozen=True)
class WordTagger:
    """A trained CRF model. Its size depends only on the number of languages and the training sample."""

    languages: list[str]
    lexicon: pa.LargeStringArray
    lexicon_classes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, text_by_language: dict[str, str]) -> "WordTagger":
        """Maximize the conditional likelihood with AdaGrad on sequences spliced from the per-language texts.

        Splicing gives every word a known label and provides examples of code-switching.
        Each text must contain at least one letter. Training is deterministic.
        """
        languages = sorted(text_by_language)
        words = extract_words_with_letters(
            pa.array(
                [text_by_language[language] for language in languages],
                pa.large_string(),
            )
        )
        parameters = [
            np.zeros((len(languages), size), np.float32)
            for size in (FEATURE_BUCKETS, len(languages))
        ]
        tagger = cls(languages, *_build_lexicon(words), *parameters)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        rng = np.random.default_rng(0)
        for _ in range(TRAINING_STEPS):
            gradients = tagger._gradients(*_sample_code_switched_sequences(words, rng))
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                parameter -= LEARNING_RATE * gradient / np.sqrt(accumulator)
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability of each language (row) for each word (column), conditioned on the full text."""
        scores = self._scores(words, *self._features(words.distinct))
        return forward_backward(scores, self.transitions, words.bounds).marginals()

    def _features(
        self, distinct_words: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket and word index of every feature of the given words."""
        padded_text = "".join(
            map(" {} ".format, distinct_words.to_numpy(zero_copy_only=False))
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        lengths = pc.utf8_length(distinct_words).to_numpy() + 2
        offsets = lengths_to_offsets(lengths)
        remaining = suffix_lengths(offsets)
        ngram_lengths = {*GRAM_LENGTHS, *(length + 1 for length in AFFIX_LENGTHS)}
        ngram_hashes = {
            length: hash_ngrams(code_points, remaining, length)
            for length in ngram_lengths
        }

        lexicon_indices = (
            pc.index_in(distinct_words, self.lexicon)
            .fill_null(len(self.lexicon))
            .to_numpy()
        )
        word_features = [mix64(self.lexicon_classes[lexicon_indices])]
        for length in AFFIX_LENGTHS:
            for start in (
                offsets[:-1],
                np.maximum(offsets[:-1], offsets[1:] - length - 1),
            ):
                word_features.append(mix64(ngram_hashes[length + 1][start]))
        hashes = np.concatenate(
            [*(ngram_hashes[length] for length in GRAM_LENGTHS), *word_features]
        )
        indices = np.arange(len(distinct_words))
        word_indices = np.concatenate(
            [np.repeat(indices, lengths)] * len(GRAM_LENGTHS)
            + [indices] * len(word_features)
        )
        return hashes.view(np.int64) & (FEATURE_BUCKETS - 1), word_indices

    def _scores(
        self, words: Words, buckets: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        return _scatter_add(
            self.weights, buckets, word_indices, len(words.distinct)
        ).take(words.codes, axis=1)

    def _gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients, computed as expected minus observed counts."""
        buckets, word_indices = self._features(words.distinct)
        posterior = forward_backward(
            self._scores(words, buckets, word_indices), self.transitions, words.bounds
        )
        one_hot = np.eye(len(self.languages), dtype=np.float32)[:, labels]
        errors = _scatter_add(
            posterior.marginals() - one_hot,
            slice(None),
            words.codes,
            len(words.distinct),
        )
        observed = (one_hot[:, :-1] * ~posterior.opens[1:]) @ one_hot[:, 1:].T
        return (
            _scatter_add(errors, word_indices, buckets, FEATURE_BUCKETS),
            posterior.expected_transitions() - observed,
        )


def _scatter_add(
    rows: np.ndarray, sources: np.ndarray | slice, targets: np.ndarray, size: int
) -> np.ndarray:
    """For each row, sum the values at ``sources`` into ``size`` bins indexed by ``targets``."""
    return np.array(
        [np.bincount(targets, row[sources], size) for row in rows], np.float32
    )


def _build_lexicon(words: Words) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the frequent words and their classes, plus a trailing class for out-of-vocabulary words.

    A class encodes which language uses the word most and whether the word is nearly exclusive to it.
    """
    is_frequent = np.bincount(words.codes) >= LEXICON_MIN_COUNT
    codes_by_language = np.split(words.codes, words.bounds[1:-1])
    rates = np.array(
        [
            np.bincount(codes, minlength=len(is_frequent))[is_frequent] / len(codes)
            for codes in codes_by_language
        ]
    )
    classes = (
        1 + 2 * rates.argmax(axis=0) + (rates.max(axis=0) > 0.9 * rates.sum(axis=0))
    )
    return words.distinct.filter(is_frequent), np.append(classes, 0).astype(np.uint64)


def _sample_code_switched_sequences(
    words: Words, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Return code-switched sequences of random spans and their labels, sampling languages uniformly."""
    languages = rng.integers(len(words.counts), size=SPANS_PER_STEP)
    starts = rng.integers(words.bounds[languages], words.bounds[languages + 1])
    lengths = np.minimum(
        rng.geometric(1 / MEAN_SPAN_WORDS, len(starts)),
        words.bounds[languages + 1] - starts,
    )
    unique_codes, codes = np.unique(
        words.codes[concat_ranges(starts, lengths)], return_inverse=True
    )
    offsets = lengths_to_offsets(lengths)[::SPANS_PER_SEQUENCE]
    return Words(words.distinct.take(unique_codes), codes, offsets), np.repeat(
        languages, lengths
    )
