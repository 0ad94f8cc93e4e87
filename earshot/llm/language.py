"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram vector is the element-wise product of its letter
vectors, each rotated by its position, and a text vector is the sum of its n-gram vectors. A language prototype is the
sum of its text vectors, and a text is assigned to the prototype with the highest cosine similarity. Sums are exact
integers, so training is a single aggregation and does not depend on the partitioning.
"""

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, make_valid_utf8, when

from earshot.llm.batches import slice_batches
from earshot.llm.corpus import select_utf8_texts, select_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_BLOCK_CHARS = 512 * 1024
_BLOCK_GRAMS = 4096


@dataclass(frozen=True)
class TextVectorizer:
    """Encodes texts as vectors, ignoring case. An n-gram spans at most one word and the separators on either side."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 8 or self.gram_letters < 3:
            raise ValueError(
                "The dimensions must be a multiple of 8, and an n-gram needs three letters or more"
            )

    @property
    def noise(self) -> float:
        """The standard deviation of the cosine similarity between texts that share no n-gram."""
        return self.dimensions**-0.5

    def letter(self, letter: str) -> np.ndarray:
        bits = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions // 8
        )
        return 1 - 2 * np.unpackbits(np.frombuffer(bits, np.uint8)).astype(np.int8)

    def bundle(self, texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the text vectors by zero-based group id. Long texts are processed in blocks."""
        padded = [f" {text.lower()} " for text in texts]
        stream = "".join(padded)
        offsets = np.cumsum([0, *map(len, padded)])
        sums = np.zeros((group_ids.max() + 1, self.dimensions), np.int64)
        overlap = self.gram_letters - 1
        for start in range(0, len(stream) - overlap, _BLOCK_CHARS):
            block = stream[start : start + _BLOCK_CHARS + overlap]
            ngram_groups = np.repeat(
                group_ids, np.diff(offsets.clip(start, start + len(block) - overlap))
            )
            self._add_block(
                sums[ngram_groups.min() : ngram_groups.max() + 1],
                block,
                ngram_groups - ngram_groups.min(),
            )
        return sums

    def _add_block(
        self, sums: np.ndarray, block: str, ngram_groups: np.ndarray
    ) -> None:
        """Encode each distinct n-gram once and add it to ``sums``, weighted by its counts (exact as floats)."""
        alphabet, char_ids = _encode_characters(block)
        codes = np.zeros(len(ngram_groups), np.uint64)
        for position in range(self.gram_letters):
            codes = (
                codes * np.uint64(len(alphabet) | 1)
                + char_ids[position : position + len(ngram_groups)]
            )
        ngram_ids, unique_codes = pd.factorize(codes, size_hint=_BLOCK_GRAMS)
        ngram_starts = np.empty(len(unique_codes), np.int64)
        ngram_starts[ngram_ids] = np.arange(len(ngram_ids))
        ngrams = char_ids[ngram_starts[:, None] + np.arange(self.gram_letters)]

        letter_vectors = np.stack([self.letter(letter) for letter in alphabet])
        for start in range(0, len(ngrams), _BLOCK_GRAMS):
            chunk = ngrams[start : start + _BLOCK_GRAMS]
            flat_indices = (ngram_groups * len(chunk) + ngram_ids - start)[
                (ngram_ids >= start) & (ngram_ids < start + len(chunk))
            ]
            counts = np.bincount(
                flat_indices, minlength=len(sums) * len(chunk)
            ).reshape(len(sums), -1)
            is_in_word = chunk[:, 1:-1].all(axis=1)
            ngram_vectors = letter_vectors[chunk[is_in_word, 0]]
            for position in range(1, self.gram_letters):
                ngram_vectors *= np.roll(letter_vectors, position, axis=1)[
                    chunk[is_in_word, position]
                ]
            sums += (
                counts[:, is_in_word].astype(np.float32)
                @ ngram_vectors.astype(np.float32)
            ).astype(np.int64)


def _encode_characters(text: str) -> tuple[list[str], np.ndarray]:
    """Return the text's alphabet and each character's index in it. All non-letters map to the space at index 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(code_points))
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    index_lookup = np.zeros(code_points.max() + 1, np.uint32)
    index_lookup[letters] = np.arange(1, len(letters) + 1)
    return [" ", *map(chr, letters)], index_lookup[code_points]


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, sorted by language name."""

    vectors: TextVectorizer
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, vectorizer: TextVectorizer = TextVectorizer()
    ) -> "LanguageProfiles":
        """Train on the full ``text`` of every document with a ``lang``. Raises if ``MAX_LANGUAGES`` is exceeded."""

        def sum_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                labels = batch["lang"].dictionary_encode()
                sums = vectorizer.bundle(
                    batch["text"].to_pylist(),
                    labels.indices.to_numpy().astype(np.int64),
                )
                language, axis = np.nonzero(sums)
                yield pa.record_batch(
                    [labels.dictionary.take(language), axis, sums[language, axis]],
                    column_names,
                )

        column_names = ["lang", "axis", "value"]
        label = make_valid_utf8(col("lang").cast("string")).alias("lang")
        labelled = select_utf8_texts(docs, label).where(col("lang") != UNDETERMINED)
        partial_sums = labelled.mapInArrow(
            sum_by_language, "lang string, axis bigint, value bigint"
        )
        totals = partial_sums.groupBy("lang", "axis").agg(F.sum("value").alias("value"))
        sparse_vectors = totals.groupBy("lang").agg(
            collect_list(array("axis", "value"))
        )
        language_rows = (
            sparse_vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(
                f"The documents are labelled with over {MAX_LANGUAGES} languages"
            )
        prototypes = np.zeros((len(language_rows), vectorizer.dimensions))
        for prototype, (_, entries) in zip(prototypes, language_rows):
            axes, values = np.array(entries).T
            prototype[axes] = values
        return cls(
            vectorizer,
            [language for language, _ in language_rows],
            _normalize_rows(prototypes),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict ``lang_pred`` from each document's full text alone. ``score`` is the cosine similarity, floored at 0.

        Ties are broken by language name. The result is ``und`` with score 0 if the text is null or has no letters, or
        if no language was learned. Invalid UTF-8 bytes are treated as non-letters.
        Drops null ids, deduplicates by id and ignores other columns. Empty input gives empty output.
        """
        vectorizer = self.vectors
        languages = pa.array(self.languages or [UNDETERMINED])
        prototypes = (
            self.prototypes if self.languages else np.zeros((1, vectorizer.dimensions))
        )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                similarities = (
                    _normalize_rows(
                        vectorizer.bundle(
                            batch["text"].to_pylist(), np.arange(len(batch))
                        )
                    )
                    @ prototypes.T
                )
                similarities = similarities.round(9)
                predictions = batch.drop_columns("text").append_column(
                    "best", languages.take(similarities.argmax(axis=1))
                )
                yield predictions.append_column(
                    "cosine", pa.array(similarities.max(axis=1).clip(0, 1))
                )

        texts = select_utf8_texts(docs).withColumn(
            "has_letter", col("text").rlike(r"\p{L}")
        )
        return texts.mapInArrow(
            predict_batches,
            "doc_id bigint, has_letter boolean, best string, cosine double",
        ).select(
            "doc_id",
            when(col("has_letter"), col("best"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("has_letter"), col("cosine")).otherwise(0.0).alias("score"),
        )

    def rejects(self, docs: DataFrame, min_score: float | None = None) -> DataFrame:
        """Return the ``doc_id`` of documents matching no learned language. ``min_score`` defaults to twice the noise.

        If no language was learned, texts cannot be classified, so only those without letters are rejected.
        """
        if not self.languages:
            return (
                select_texts(docs).where(~col("text").rlike(r"\p{L}")).select("doc_id")
            )
        is_low_score = col("score") < (
            2 * self.vectors.noise if min_score is None else min_score
        )
        return (
            self.identify(docs)
            .where(is_low_score | (col("lang_pred") == UNDETERMINED))
            .select("doc_id")
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
