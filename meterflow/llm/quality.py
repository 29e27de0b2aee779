"""Filter low-quality documents by comparing their histograms with per-language profiles.

Each language profile holds two distributions fitted on the corpus itself: character class
frequencies and common word frequencies. A document is kept if it passes the base length and
repetition rules and the Jensen-Shannon distances of its two histograms are within the thresholds.

Fitting and evaluation each scan the texts once. Only counts are shuffled, never documents.
"""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import (
    Columns,
    arrow_schema,
    as_list,
    map_slices,
    lengths_to_offsets,
    slice_bounds,
    sanitize_text,
)
from meterflow.llm.words import WHITE_SPACE, TokenizedWords, split_words

CHAR_CLASSES = (
    "lower",
    "upper",
    "letter",
    "digit",
    "space",
    "pause",
    "mark",
    "symbol",
    "other",
)
NUM_COMMON_WORDS = 24
MAX_LANGUAGES = 2_000

_CLASS_OF_CATEGORY = {
    **{"Ll": "lower", "Lu": "upper", "L": "letter", "M": "letter", "N": "digit"},
    **{"Z": "space", "P": "mark", "S": "symbol", "C": "other"},
}
_CLASS_OF_CHARACTER = {
    **dict.fromkeys(WHITE_SPACE, "space"),
    **dict.fromkeys(".,;:", "pause"),
    **dict.fromkeys("#*%&@_/\\[]{}", "symbol"),
}
# Frequencies are summed as fixed-point integers so that totals do not depend on summation order.
_SCALE = 1_000_000
_FOLD_COLUMNS = tuple(f"fold_{fold}" for fold in range(7))
_SMALL_FOLD_SIZE = 20
# Divided by the word count and added to each squared threshold. The character class term allows for
# a few outlier words, and the word term allows for sampling noise.
_SAMPLING_TOLERANCE = np.array([5, NUM_COMMON_WORDS / (8 * np.log(2))])
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances use base-2 logarithms, so they range from 0 to 1.

    Each distance is divided by its threshold and the two are combined with the Euclidean norm, so
    two moderate distances can together reject a document. Sampling noise or a single phone number
    can put a short text far from every profile. Both thresholds are therefore relaxed for shorter
    texts, and word frequencies are compared only for texts of at least `min_words_compared` words.
    """

    min_words: int = 50
    most_repeat_percent: int = 50
    most_class_distance: float = 0.24
    most_word_distance: float = 0.31
    min_words_compared: int = 80
    min_reference_documents: int = 5


class LanguageProfile(NamedTuple):
    """A language's mean relative frequencies of `CHAR_CLASSES` and of its common `words`.

    The last entry of `word_shares` covers all other words.
    """

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of `counts` to a reference distribution."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((freqs + reference) / 2) - (_entropy(freqs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def fit_language_profiles(
    documents: DataFrame, rules: QualityRules
) -> dict[str, LanguageProfile]:
    """Fit a profile for each `lang` from its prose-like documents.

    These are documents that pass the base rules and consist mostly of lowercase or caseless
    letters. Each counts once, regardless of length. Languages with too few such documents, or
    outside the `MAX_LANGUAGES` largest, get no profile.

    To keep a large cluster of duplicates from dominating a profile, documents are assigned to folds
    by their minimum word hash, which duplicates share. A common word must be frequent in most
    folds, and oversized folds are downweighted to the median fold size.
    """
    partial_sums = map_slices(
        documents.select(sanitize_text(), sanitize_text("lang")),
        lambda batch: _sum_frequencies(batch, rules),
        "lang string, word string, class int, "
        + ", ".join(f"{fold} long" for fold in _FOLD_COLUMNS),
    )
    totals = partial_sums.groupBy("lang", "word", "class").agg(
        F.array(*map(F.sum, _FOLD_COLUMNS)).alias("sums")
    )
    upper_half_sums = F.slice(
        F.sort_array("sums"), len(_FOLD_COLUMNS) // 2 + 1, len(_FOLD_COLUMNS)
    )
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("class"), upper_half_sums.desc(), "word"
    )
    ranked = totals.withColumn("rank", F.row_number().over(rank_window))
    bins = ranked.where(F.col("rank") <= len(CHAR_CLASSES) + NUM_COMMON_WORDS)
    class_total = F.when(
        F.col("word").isNull(), F.expr("aggregate(sums, 0L, (a, b) -> a + b)")
    )
    languages = bins.groupBy("lang").agg(
        F.round(F.sum(class_total) / _SCALE).alias("documents"),
        F.sort_array(F.collect_list(F.struct("rank", "word", "sums"))).alias("bins"),
    )
    eligible = languages.where(F.col("documents") >= rules.min_reference_documents)
    top_languages = eligible.orderBy(F.desc("documents"), "lang").take(MAX_LANGUAGES)
    return {
        language.lang: _build_language_profile(language.bins)
        for language in top_languages
    }


def quality_result_column(
    profiles: Mapping[str, LanguageProfile], rules: QualityRules
) -> Column:
    """Build a struct column that evaluates `text` and `lang`; see `evaluate_documents` for fields."""
    schema = arrow_schema(_QUALITY_RESULT_SCHEMA)

    @F.arrow_udf(f"struct<{_QUALITY_RESULT_SCHEMA}>")
    def evaluate_quality(texts: pa.Array, languages: pa.Array) -> pa.Array:
        results = (
            _evaluate_texts(texts[bounds], languages[bounds], profiles, rules)
            for bounds in slice_bounds(texts)
        )
        batches = [pa.record_batch(columns, schema=schema) for columns in results]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    return evaluate_quality(sanitize_text(), sanitize_text("lang"))


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a filter decision for each `text`. Returns `doc_id` and:

    - `n_words`, `word_chars` (code points in words), `n_symbols` (occurrences of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words that belong to a repeated trigram;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `class_distance` and `word_distance`: null if the text is too short to compare;
    - `kept`: whether the document passes the filter.

    If a document is too far from the profile for its `lang`, or its `lang` is null or has no
    profile, it is scored against the nearest profile so that mislabeling does not cause rejection.
    If there are no profiles, only the base rules apply. Null or empty text has no words and fails
    them. Each input row produces one output row, including duplicates and rows with a null
    `doc_id`. Other columns are ignored.
    """
    quality_result = quality_result_column(
        fit_language_profiles(documents, rules), rules
    )
    return documents.select("doc_id", quality_result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, preserving all input columns."""
    return documents.where(
        quality_result_column(fit_language_profiles(documents, rules), rules)["kept"]
    )


def _build_language_profile(bins: list[Row]) -> LanguageProfile:
    """Build a profile from per-fold frequency sums: character classes in reverse, then words."""
    sums = np.array([entry.sums for entry in bins]) / _SCALE
    fold_sizes = sums[: len(CHAR_CLASSES)].sum(axis=0)
    fold_size_cap = max(np.median(fold_sizes), _SMALL_FOLD_SIZE)
    weights = fold_size_cap / np.maximum(fold_sizes, fold_size_cap)
    class_freqs, word_freqs = np.split(
        sums @ weights / (fold_sizes @ weights), [len(CHAR_CLASSES)]
    )
    words = [entry.word for entry in bins[len(CHAR_CLASSES) :]]
    return LanguageProfile(
        class_freqs[::-1], words, np.append(word_freqs, max(1 - word_freqs.sum(), 0))
    )


def _evaluate_texts(
    texts: pa.Array,
    languages: pa.Array,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules,
) -> Columns:
    words = split_words(texts)
    n_repeat_words = _count_repeated_words(words)
    base_failed = _fails_base_rules(words.per_text, n_repeat_words, rules)
    class_counts = _count_char_classes(texts)
    normalized_vocab = _plain(words.vocabulary)
    squared_thresholds = np.square(
        [rules.most_class_distance, rules.most_word_distance]
    )
    thresholds = np.sqrt(
        squared_thresholds
        + _SAMPLING_TOLERANCE / np.maximum(words.per_text, 1)[:, None]
    )
    is_comparable = words.per_text[:, None] >= [
        rules.min_words,
        rules.min_words_compared,
    ]

    best_distances = np.full((len(texts), 2), np.nan)
    best_scores = np.full(len(texts), np.inf)

    def update_best_scores(mask: np.ndarray, profile: LanguageProfile) -> None:
        if len(rows := np.flatnonzero(mask)):
            word_counts = _count_common_words(
                words, normalized_vocab, mask, profile.words
            )
            class_distances = jensen_shannon_distance(
                class_counts[rows], profile.class_shares
            )
            word_distances = jensen_shannon_distance(
                word_counts[rows], profile.word_shares
            )
            distances = np.column_stack([class_distances, word_distances])
            scores = np.linalg.norm(
                distances / thresholds[rows] * is_comparable[rows], axis=1
            )
            is_closer = scores < best_scores[rows]
            best_distances[rows[is_closer]], best_scores[rows[is_closer]] = (
                distances[is_closer],
                scores[is_closer],
            )

    labels = languages.to_numpy(zero_copy_only=False)
    for lang in profiles.keys() & set(labels):
        update_best_scores(labels == lang, profiles[lang])
    needs_fallback = (best_scores > 1) & ~base_failed
    for profile in profiles.values():
        update_best_scores(needs_fallback, profile)

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return [
        words.per_text,
        np.diff(lengths_to_offsets(word_lengths)[lengths_to_offsets(words.per_text)]),
        pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        [_count_duplicate_lines(text) for text in as_list(texts)],
        n_repeat_words,
        base_failed,
        ~base_failed & ((best_scores <= 1) | (not profiles)),
        *(
            pa.array(d, from_pandas=True)
            for d in np.where(is_comparable, best_distances, np.nan).T
        ),
    ]


def _sum_frequencies(batch: pa.RecordBatch, rules: QualityRules) -> Columns:
    """Sum character class and word frequencies by language and fold over prose-like documents."""
    words = split_words(batch["text"])
    class_counts = _count_char_classes(batch["text"])
    lower, letter, space = (
        class_counts[:, CHAR_CLASSES.index(n)] for n in ("lower", "letter", "space")
    )
    is_prose = 4 * (lower + letter) >= 3 * (class_counts.sum(axis=1) - space)
    is_prose &= ~_fails_base_rules(
        words.per_text, _count_repeated_words(words), rules
    ) & (words.per_text > 0)
    languages = batch["lang"].dictionary_encode()
    language_codes = languages.indices.to_numpy().astype(np.int64)
    min_hashes = np.full(len(batch), 2**64 - 1, np.uint64)
    np.minimum.at(min_hashes, words.owners, words.hashes())
    folds = (min_hashes % len(_FOLD_COLUMNS)).astype(np.int64)

    def sum_by_fold(
        doc_indices: np.ndarray, codes: np.ndarray, freqs: np.ndarray
    ) -> pa.Table:
        pairs = pa.array(language_codes[doc_indices] << 32 | codes).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        totals = np.zeros((len(_FOLD_COLUMNS), len(keys)), np.int64)
        np.add.at(
            totals.reshape(-1),
            folds[doc_indices] * len(keys) + pairs.indices.to_numpy(),
            freqs,
        )
        key_columns = {
            "lang": languages.dictionary.take(keys >> 32),
            "code": keys.astype(np.int32),
        }
        return pa.table(key_columns | dict(zip(_FOLD_COLUMNS, totals, strict=True)))

    normalized_vocab = _plain(words.vocabulary).dictionary_encode()
    doc_indices, codes = (
        words.owners[is_prose[words.owners]],
        words.codes[is_prose[words.owners]],
    )
    word_sums = sum_by_fold(
        doc_indices,
        normalized_vocab.indices.to_numpy()[codes],
        _SCALE // words.per_text[doc_indices],
    )
    decoded_words = normalized_vocab.dictionary.take(word_sums["code"])
    word_sums = word_sums.append_column("word", decoded_words).filter(
        pc.utf8_is_alpha(decoded_words)
    )

    doc_indices, codes = np.nonzero(
        np.broadcast_to(is_prose[:, None], class_counts.shape)
    )
    freqs = (
        _SCALE
        * class_counts[doc_indices, codes]
        // class_counts.sum(axis=1)[doc_indices]
    )
    class_sums = sum_by_fold(doc_indices, codes, freqs).rename_columns(
        {"code": "class"}
    )
    combined = pa.concat_tables([word_sums, class_sums], promote_options="default")
    return [
        combined[name].combine_chunks()
        for name in ("lang", "word", "class", *_FOLD_COLUMNS)
    ]


def _fails_base_rules(
    n_words: np.ndarray, n_repeat_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    is_repetitive = 100 * n_repeat_words > rules.most_repeat_percent * n_words
    return (n_words < rules.min_words) | is_repetitive


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    # Dictionary-encode after each word so equal n-grams in a text share an ID, without collisions.
    ngram_ids = words.owners[starts]
    for step in range(3):
        pairs = ngram_ids.astype(np.int64) << 32 | words.codes[starts + step]
        ngram_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.per_text))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer("".join(as_list(texts)).encode("utf-32-le"), "<u4")
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = CHAR_CLASSES.index(
            _classify_character(chr(code_point))
        )
    row_offsets = np.repeat(
        np.arange(len(texts)) * len(CHAR_CLASSES), pc.utf8_length(texts).to_numpy()
    )
    counts = np.bincount(
        row_offsets + class_lookup[code_points],
        minlength=len(texts) * len(CHAR_CLASSES),
    )
    return counts.reshape(-1, len(CHAR_CLASSES))


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    default_class = _CLASS_OF_CATEGORY.get(category, _CLASS_OF_CATEGORY[category[0]])
    return _CLASS_OF_CHARACTER.get(character, default_class)


def _plain(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_rtrim(vocabulary, ".,;:"))


def _count_common_words(
    words: TokenizedWords,
    normalized_vocab: pa.Array,
    text_mask: np.ndarray,
    common_words: list[str],
) -> np.ndarray:
    """Count each common word in each selected text, with a final bin for all other words."""
    bins = (
        pc.index_in(normalized_vocab, pa.array(common_words, normalized_vocab.type))
        .fill_null(len(common_words))
        .to_numpy()
    )
    word_mask = text_mask[words.owners]
    n_bins = len(common_words) + 1
    flat_indices = words.owners[word_mask] * n_bins + bins[words.codes[word_mask]]
    return np.bincount(flat_indices, minlength=len(text_mask) * n_bins).reshape(
        -1, n_bins
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)
