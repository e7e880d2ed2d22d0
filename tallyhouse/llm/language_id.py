"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored interleaved, so a few lookups return a bitmask of all languages containing an n-gram. The
predicted language is the one with the most hits after correcting for expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    map_batches,
    map_groups,
    slice_by_bytes,
    with_derived_columns,
)
from tallyhouse.llm.words import WordCache, Words, extend_hash
from tallyhouse.sources.folders import materialise

UNDETERMINED_LANGUAGE = "und"

_MAX_NGRAM_LENGTH = 5
_NUM_BLOOM_HASHES = 3
_CACHE_BYTES = 16 << 20
_SPACE_CODE = ord(" ")


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words' lowercase letter n-grams and each n-gram's word index.

    Each run of letters is padded with spaces, so that n-grams capture word boundaries.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
    padded_text = " " + " ".join(letters.to_pylist()) + " " * _MAX_NGRAM_LENGTH
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    char_to_word = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(letters).to_numpy() + 1
    )

    starts = np.arange(len(char_to_word))
    hashes = np.zeros(len(char_to_word), np.uint64)
    ngrams_by_length = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        last_chars = code_points[starts + length - 1]
        hashes = extend_hash(hashes, last_chars)
        has_letter = (
            (length > 2)
            | (last_chars != _SPACE_CODE)
            | (code_points[starts] != _SPACE_CODE)
        )
        ngrams_by_length.append((hashes[has_letter], char_to_word[starts[has_letter]]))
        can_extend = (length == 1) | (last_chars != _SPACE_CODE)
        starts = starts[can_extend]
        hashes = hashes[can_extend]
    hashes, word_indices = zip(*ngrams_by_length)
    return np.concatenate(hashes), np.concatenate(word_indices)


def _bloom_positions(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    base = hashes.astype(np.uint32)
    step = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    return (
        (base + np.uint32(probe) * step) % np.uint32(bits)
        for probe in range(_NUM_BLOOM_HASHES)
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i`` of each row of ``masks`` belongs to ``languages[i]``.

    ``false_positives`` holds the false positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def side_by_side(cls, filters: dict[str, bytes], bits: int) -> "LanguageFilters":
        """Interleave one packed Bloom filter per language."""
        masks = np.zeros((bits, -(-len(filters) // 8)), np.uint8)
        fill_ratios = np.zeros(len(filters))
        for lang_idx, packed in enumerate(filters.values()):
            column = np.unpackbits(np.frombuffer(packed, np.uint8), count=bits)
            masks[:, lang_idx // 8] |= column << (lang_idx % 8)
            fill_ratios[lang_idx] = column.mean()
        return cls(tuple(filters), masks, fill_ratios**_NUM_BLOOM_HASHES)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and ``score`` for each text."""
        words = Words.split(texts)
        counts = self._tallies.lists(words.distinct, self._tally).flatten().to_numpy()
        ngram_counts, *hits_by_lang = map(
            words.sums, counts.reshape(-1, len(self.languages) + 1).T
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )

        best_idx = np.zeros(len(texts), int)
        best_score = np.full(len(texts), -1.0)
        for lang_idx, (hits, fp_rate) in enumerate(
            zip(hits_by_lang, self.false_positives), start=1
        ):
            score = (hits / np.maximum(ngram_counts, 1) - fp_rate) / max(
                1 - fp_rate, 1e-9
            )
            score = score.clip(0, 1)
            is_better = has_letter & (score > best_score)
            best_idx[is_better], best_score[is_better] = lang_idx, score[is_better]
        predictions = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(best_idx)
        return pa.StructArray.from_arrays(
            [predictions, best_score.clip(0, 1)], ["lang_pred", "score"]
        )

    @cached_property
    def _tallies(self) -> WordCache:
        return WordCache(_CACHE_BYTES)

    def _tally(self, words: pa.Array) -> pa.ListArray:
        """Return each word's n-gram count, followed by its filter hit count for each language."""
        hashes, word_indices = _hash_ngrams(words)
        hit_masks = np.full((len(hashes), self.masks.shape[1]), 0xFF, np.uint8)
        for positions in _bloom_positions(hashes, len(self.masks)):
            hit_masks &= self.masks[positions]
        counts = np.empty((len(words), len(self.languages) + 1), np.int32)
        counts[:, 0] = np.bincount(word_indices, minlength=len(words))
        for lang_idx in range(len(self.languages)):
            is_hit = hit_masks[:, lang_idx // 8] >> (lang_idx % 8) & 1
            counts[:, lang_idx + 1] = np.bincount(word_indices, is_hit, len(words))
        return pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * counts.shape[1], counts.ravel()
        )


def fit_language_filters(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    sample_texts: int = 3000,
    filter_bits: int = 1 << 20,
    min_rate: float = 2e-6,
    min_share: float = 0.5,
    max_languages: int = 512,
) -> LanguageFilters:
    """Fit the filters on a hash-based sample of about ``sample_texts`` texts per language.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_rate``, and at least ``min_share`` times its relative frequency in any other. The first
    rule bounds the filter's load; the second excludes quotations and mislabelled texts. The model
    uses ``filter_bits`` bits per language and is broadcast to every executor, so having more than
    ``max_languages`` languages raises ``ValueError``.

    Rows with a null text or language are ignored, and duplicate texts count once. If no text
    contains a letter, the model has no languages.
    """
    rows = labelled.select(F.col(language_column).cast("string"), text_column).toDF(
        "lang", "text"
    )
    rows = rows.dropna()
    row_counts = dict(rows.groupBy("lang").count().take(max_languages + 1))
    if len(row_counts) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    if not row_counts:
        return LanguageFilters.side_by_side({}, filter_bits)

    lang_row_count = F.create_map(
        *(F.lit(value) for pair in row_counts.items() for value in pair)
    )[F.col("lang")]
    sample = rows.where(
        F.pmod(F.xxhash64("text"), lang_row_count) < sample_texts
    ).distinct()
    counts = map_batches(sample, _count_ngrams, "lang string, ngram long, n double")
    counts = materialise(
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    rate = F.col("n") / F.col("total")
    selected_ngrams = (
        counts.join(totals, "lang")
        .withColumn("highest", F.max(rate).over(Window.partitionBy("ngram")))
        .where((rate >= min_rate) & (rate >= min_share * F.col("highest")))
        .select("lang", "ngram")
    )
    filters_df = map_groups(
        selected_ngrams,
        ["lang"],
        partial(_build_bloom_filter, filter_bits),
        "lang string, bits binary",
    )
    filters = sorted(
        filters_df.collect(), key=lambda row: (-row_counts[row.lang], row.lang)
    )
    return LanguageFilters.side_by_side(dict(filters), filter_bits)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts):
                words = Words.split(texts[chunk])
                hashes, word_indices = _hash_ngrams(words.distinct)
                ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    ngrams.indices, np.bincount(words.codes)[word_indices]
                )
                columns = (
                    pa.repeat(language, len(counts)),
                    ngrams.dictionary,
                    counts.astype(float),
                )
                yield pa.record_batch(list(columns), ["lang", "ngram", "n"])


def _build_bloom_filter(bits: int, ngrams: pa.Table) -> pa.Table:
    is_set = np.zeros(bits, bool)
    for positions in _bloom_positions(ngrams["ngram"].to_numpy().view(np.uint64), bits):
        is_set[positions] = True
    return pa.table(
        {"lang": ngrams["lang"][:1], "bits": [np.packbits(is_set).tobytes()]}
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams typical of that language.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken in favour of the language with more labelled rows, then by
    name. All rows, including duplicates, keep their other columns; existing ``lang_pred`` and
    ``score`` columns are replaced. Empty input returns no rows.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    return with_derived_columns(
        docs,
        F.col(text_column),
        lambda texts: broadcast_filters.value.identify(texts),
        "lang_pred string, score double",
    )
