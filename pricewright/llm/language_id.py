"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored together, one bit per language in each slot, so a few lookups give
the bitmask of all languages that contain an n-gram. The predicted language is the one with the
highest hit rate, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    TokenizedBatch,
    extend_hashes,
    flat_map,
    sanitize_utf8,
    with_batch_columns,
)
from pricewright.llm.expressions import column
from pricewright.llm.staging import stage
from pricewright.runtime.execution import create_small_dataframe
from pricewright.runtime.stage import Fittable, Fitted

UNDETERMINED = "und"

# Limits the slot width, and therefore the size of the broadcast filters.
MAX_LANGUAGES = 512


@dataclass
class LanguageIdentifier(Fittable):
    """Fits one Bloom filter per language from all rows with a language label.

    An n-gram of up to ``max_order`` characters is characteristic of a language if its relative frequency
    in that language is at least ``min_rate``, and at least ``min_relative_rate`` times its relative frequency
    in any other. The first threshold bounds the filter's fill ratio; the second excludes quoted foreign text.
    """

    text: str = "text"
    language: str = "lang"
    max_order: int = 4
    n_slots: int = 2**20
    n_hashes: int = 3
    min_rate: float = 2e-6
    min_relative_rate: float = 0.3

    def _fit(self, docs: DataFrame) -> LanguageIdentifierModel:
        labelled = docs.select(
            sanitize_utf8(self.text),
            column(self.language).cast("string").alias("language"),
        )
        count_ngrams = partial(_count_ngrams, max_order=self.max_order)
        partial_counts = flat_map(
            labelled.dropna(subset="language"),
            count_ngrams,
            "language string, ngram long, n long",
        )
        counts = stage(
            partial_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n")),
            "language-ngrams",
        )
        totals = (
            counts.groupBy("language")
            .agg(F.sum("n").alias("total"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"Column {self.language} has more than {MAX_LANGUAGES} languages"
            )
        totals.sort(key=lambda row: (-row.total, row.language))
        languages = [row.language for row in totals]
        return LanguageIdentifierModel(
            self.text,
            languages,
            self._filters(counts, totals),
            self.max_order,
            self.n_hashes,
        )

    def _filters(
        self, counts: DataFrame, totals: Sequence[tuple[str, int]]
    ) -> np.ndarray:
        indexed_totals = [
            (*total, lang_index) for lang_index, total in enumerate(totals)
        ]
        languages = create_small_dataframe(
            counts.sparkSession,
            indexed_totals,
            "language string, total long, number int",
        )
        rate = F.col("n") / F.col("total")
        selected_ngrams = (
            counts.join(F.broadcast(languages), "language")
            .filter(rate >= self.min_rate)
            .withColumn("highest_rate", F.max(rate).over(Window.partitionBy("ngram")))
            .filter(rate >= self.min_relative_rate * F.col("highest_rate"))
        )
        set_bits = partial(_set_bits, n_slots=self.n_slots, n_hashes=self.n_hashes)
        bits = flat_map(
            selected_ngrams.select("ngram", "number"),
            set_bits,
            "slot int, byte int, bit int",
        )
        filter_bytes = (
            bits.groupBy("slot", "byte").agg(F.bit_or("bit").alias("bits")).toArrow()
        )
        filters = np.zeros((self.n_slots, -(-len(totals) // 8)), np.uint8)
        filters[filter_bytes["slot"].to_numpy(), filter_bytes["byte"].to_numpy()] = (
            filter_bytes["bits"].to_numpy()
        )
        return filters


@dataclass
class LanguageIdentifierModel(Fitted):
    """Adds ``lang_pred`` and ``score``, the predicted language's n-gram hit rate corrected for false positives.

    Each row is scored independently on its full text. Texts that are null or contain no letters get
    ``und`` with a score of 0, as do all texts if no language was learned. Ties go to the language with
    more training text.
    """

    text: str
    languages: Sequence[str]
    filters: np.ndarray
    max_order: int
    n_hashes: int

    @property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        return (
            np.array(
                [
                    _get_bit(self.filters, lang_index).mean()
                    for lang_index in range(len(self.languages))
                ]
            )
            ** self.n_hashes
        )

    def _transform(self, docs: DataFrame) -> DataFrame:
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(self.filters)
        model_params = (
            self.languages,
            self.false_positive_rates,
            self.max_order,
            self.n_hashes,
        )

        def predict_batch(texts: pa.Array) -> tuple:
            return _predict_languages(texts, broadcast_filters.value, *model_params)

        return with_batch_columns(
            docs,
            sanitize_utf8(self.text),
            predict_batch,
            "lang_pred string, score double",
        )


def _extract_ngrams(
    vocabulary: pa.Array, max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of each distinct word's lowercased letters, and the word index of each n-gram."""
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " ")
    padded = pc.binary_join_element_wise("", pc.ascii_trim(letters, " "), "", " ")
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    char_to_word = np.repeat(
        np.arange(len(padded), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    hashes = np.zeros(len(char_to_word), np.uint64)
    has_letter = np.zeros(len(char_to_word), bool)
    ngrams, word_indices = [], []
    for offset in range(max_order):
        last_chars = code_points[offset:]
        hashes = extend_hashes(hashes[: len(last_chars)], last_chars)
        has_letter = has_letter[: len(last_chars)] | (last_chars != ord(" "))
        is_ngram = has_letter & (
            char_to_word[: len(last_chars)] == char_to_word[offset:]
        )
        ngrams.append(hashes[is_ngram])
        word_indices.append(char_to_word[offset:][is_ngram])
    return np.concatenate(ngrams).view(np.int64), np.concatenate(word_indices)


def _count_ngrams(texts: pa.Array, languages: pa.Array, max_order: int) -> tuple:
    words = TokenizedBatch.of(texts)
    languages = languages.dictionary_encode()
    ngrams, word_indices = _extract_ngrams(words.vocabulary, max_order)
    encoded_ngrams = pa.array(ngrams).dictionary_encode()
    word_languages = languages.indices.to_numpy()[words.text_numbers]
    counts_by_language = []
    for lang_index in range(len(languages.dictionary)):
        word_counts = np.bincount(
            words.codes[word_languages == lang_index], minlength=len(words.vocabulary)
        )
        ngram_counts = np.bincount(
            encoded_ngrams.indices.to_numpy(), word_counts[word_indices]
        ).astype(np.int64)
        ngram_indices = np.flatnonzero(ngram_counts)
        counts_by_language.append(
            (
                np.full(len(ngram_indices), lang_index),
                ngram_indices,
                ngram_counts[ngram_indices],
            )
        )
    lang_indices, ngram_indices, counts = map(np.concatenate, zip(*counts_by_language))
    return (
        languages.dictionary.take(lang_indices),
        encoded_ngrams.dictionary.take(ngram_indices),
        counts,
    )


def _hash_to_slots(
    ngrams: np.ndarray, n_slots: int, n_hashes: int
) -> Iterator[np.ndarray]:
    """Map each n-gram to its filter slots by double hashing on the low and high 32 bits of its hash."""
    base = ngrams.astype(np.uint32)
    step = (ngrams >> 32).astype(np.uint32) | 1
    return ((base + i * step) % n_slots for i in range(n_hashes))


def _set_bits(
    ngrams: pa.Array, numbers: pa.Array, n_slots: int, n_hashes: int
) -> tuple:
    slots = np.concatenate(list(_hash_to_slots(ngrams.to_numpy(), n_slots, n_hashes)))
    byte_index, bit_offset = np.divmod(np.tile(numbers.to_numpy(), n_hashes), 8)
    return slots.astype(np.int32), byte_index, 1 << bit_offset


def _get_bit(masks: np.ndarray, bit_index: int) -> np.ndarray:
    return (masks[:, bit_index // 8] >> (bit_index % 8)) & 1


def _predict_languages(
    texts: pa.Array,
    filters: np.ndarray,
    languages: Sequence[str],
    false_positive_rates: np.ndarray,
    max_order: int,
    n_hashes: int,
) -> tuple:
    words = TokenizedBatch.of(texts)
    text_indices = words.text_numbers
    ngrams, word_indices = _extract_ngrams(words.vocabulary, max_order)
    masks = reduce(
        np.bitwise_and,
        (
            filters.take(slots, axis=0)
            for slots in _hash_to_slots(ngrams, len(filters), n_hashes)
        ),
    )

    def sum_per_text(ngram_weights: np.ndarray | None) -> np.ndarray:
        word_totals = np.bincount(word_indices, ngram_weights, len(words.vocabulary))
        return np.bincount(text_indices, word_totals[words.codes], len(texts))

    n_ngrams = np.maximum(sum_per_text(None), 1)
    # The last row represents "undetermined" and is the argmax only when there are no languages.
    scores = np.full((len(languages) + 1, len(texts)), -np.inf)
    for lang_index, fpr in enumerate(false_positive_rates):
        scores[lang_index] = (
            (sum_per_text(_get_bit(masks, lang_index)) / n_ngrams - fpr) / (1 - fpr)
            if fpr < 1
            else 0
        )
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    best_indices = np.where(has_letter, scores.argmax(axis=0), len(languages))
    return pa.array([*languages, UNDETERMINED]).take(best_indices), scores[
        best_indices, np.arange(len(texts))
    ].clip(0, 1)
