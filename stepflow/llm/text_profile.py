"""Text metrics used by the quality rules: repetition, symbol counts and three histograms."""

import unicodedata
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stepflow.llm.batches import (
    Words,
    rank_in_runs,
    run_lengths,
    run_starts,
    mix64,
    text_slices,
    window_hashes,
)

CHARACTER_CLASSES = ("space", "letter", "capital", "digit", "punctuation", "symbol")

_PROFILE = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,"
    " n_repeat_words BIGINT, reference STRING, char_counts ARRAY<BIGINT>, word_counts ARRAY<BIGINT>"
    ", rank_counts ARRAY<BIGINT>"
)
_WHITE_SPACE = " \t\n\v\f\r"
# Characters counted in n_symbols.
_SYMBOLS = "#*$%&|<>"
# Standard prose punctuation. Any other punctuation is classified as a symbol.
_PUNCTUATION = ".,;:!?'\"()-¡¿«»–—‘’“”„…、。，！？"
_REPEAT_WIDTH = 3


def text_profile(
    text: Column, lang: Column, common_words: Mapping[str, Sequence[str]], n_ranks: int
) -> Column:
    """Return a struct of metrics for the full text. A null text is treated as empty.

    - ``n_words`` and ``word_chars``: the number of words and of code points in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once.
    - ``char_counts``: code point counts per class in ``CHARACTER_CLASSES``.
    - ``word_counts``: the count of each of the ``common_words`` of the ``reference`` language,
      followed by the total for all other words. ``reference`` is ``lang``, or the language with
      the most common-word matches if ``lang`` is null. It is null if ``lang`` has no common words.
    - ``rank_counts``: the same for the text's ``n_ranks`` most frequent alphabetic words. This
      rank-frequency distribution is similar across languages.
    """

    @F.arrow_udf(_PROFILE)
    def profile(texts: pa.Array, langs: pa.Array) -> pa.Array:
        chunks = (
            (texts[row_slice], langs[row_slice]) for row_slice in text_slices(texts)
        )
        return pa.concat_arrays(
            [_profile(*chunk, common_words, n_ranks) for chunk in chunks]
        )

    return profile(text, lang)


def normalize_words(words: Words) -> pa.Array:
    """Lowercase the distinct words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)


def count_term_frequencies(
    words: Words, terms: pa.DictionaryArray
) -> tuple[np.ndarray, ...]:
    """Count alphabetic terms per text; return text indices, dictionary indices and counts."""
    is_alpha = pc.match_substring_regex(terms.dictionary, r"^[\pL\pM]+$")
    term_ids = terms.indices.to_numpy()[words.codes]
    keys = (words.texts.astype(np.int64) << 32) + term_ids
    keys = np.sort(keys[is_alpha.to_numpy(zero_copy_only=False)[term_ids]])
    starts = run_starts(keys)
    return *np.divmod(keys[starts], 1 << 32), run_lengths(starts, len(keys))


def _profile(
    texts: pa.Array,
    langs: pa.Array,
    common_words: Mapping[str, Sequence[str]],
    n_ranks: int,
) -> pa.StructArray:
    words = Words.of(texts)
    strings = texts.fill_null("").to_pylist()
    terms = normalize_words(words)
    reference_langs, word_counts = _word_histograms(
        words, terms, langs.to_pylist(), common_words
    )
    char_counts = _character_histograms(strings)
    columns = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": char_counts[:, -1],
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, strings), np.int64),
        "n_repeat_words": _count_repeated_words(words),
        "reference": pa.array(reference_langs, pa.string()),
        "char_counts": list(
            np.add.reduceat(char_counts, range(len(CHARACTER_CLASSES)), axis=1)
        ),
        "word_counts": pa.array(word_counts, pa.list_(pa.int64())),
        "rank_counts": list(_rank_histograms(words, terms, n_ranks)),
    }
    return pa.record_batch(columns).to_struct_array()


def _character_class(character: str) -> int:
    """Return the index in ``CHARACTER_CLASSES``, or one past the last index for ``_SYMBOLS``."""
    if character in _SYMBOLS:
        return len(CHARACTER_CLASSES)
    category = unicodedata.category(character)
    if character.isspace():
        name = "space"
    elif category == "Lu":
        name = "capital"
    elif category[0] in "LM":
        name = "letter"
    elif category[0] == "N":
        name = "digit"
    else:
        name = "punctuation" if character in _PUNCTUATION else "symbol"
    return CHARACTER_CLASSES.index(name)


def _character_histograms(texts: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    occurrences = np.bincount(code_points)
    class_lookup = np.zeros(len(occurrences), np.uint8)
    for code_point in np.flatnonzero(occurrences):
        class_lookup[code_point] = _character_class(chr(code_point))
    per_text = np.split(
        class_lookup[code_points], np.cumsum(list(map(len, texts)))[:-1]
    )
    return np.stack(
        [np.bincount(ids, minlength=len(CHARACTER_CLASSES) + 1) for ids in per_text]
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    end_offset = _REPEAT_WIDTH - 1
    starts = np.flatnonzero(words.texts[:-end_offset] == words.texts[end_offset:])
    word_keys = (words.texts.astype(np.uint64) << np.uint64(32)) + words.codes.astype(
        np.uint64
    )
    ngram_hashes = window_hashes(mix64(word_keys), _REPEAT_WIDTH)[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WIDTH):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.texts[is_covered], minlength=len(words.counts))


def _rank_histograms(words: Words, terms: pa.Array, n_ranks: int) -> np.ndarray:
    text_ids, _, counts = count_term_frequencies(words, terms.dictionary_encode())
    counts_desc = (text_ids << 32) - np.sort((text_ids << 32) - counts)
    ranks = rank_in_runs(text_ids)
    histograms = np.zeros((len(words.counts), n_ranks + 1), np.int64)
    is_top = ranks < n_ranks
    histograms[text_ids[is_top], ranks[is_top]] = counts_desc[is_top]
    histograms[:, -1] = words.counts - histograms.sum(axis=1)
    return histograms


def _word_histograms(
    words: Words,
    terms: pa.Array,
    langs: list,
    common_words: Mapping[str, Sequence[str]],
) -> tuple[list[str | None], list[np.ndarray | None]]:
    vocabulary = sorted({word for lexicon in common_words.values() for word in lexicon})
    index = {word: i for i, word in enumerate(vocabulary)}
    columns = {
        lang: np.array([index[w] for w in lexicon])
        for lang, lexicon in common_words.items()
    }
    vocabulary_indices = pc.index_in(terms, pa.array(vocabulary, pa.string()))
    word_ids = vocabulary_indices.fill_null(len(vocabulary)).to_numpy()[words.codes]

    reference_langs, histograms = [], []
    for lang, ids in zip(langs, np.split(word_ids, np.cumsum(words.counts)[:-1])):
        counts = np.bincount(ids, minlength=len(vocabulary))
        if lang is None:
            lang = max(
                sorted(columns),
                key=lambda name: counts[columns[name]].sum(),
                default=None,
            )
        common = counts[columns[lang]] if lang in columns else None
        reference_langs.append(None if common is None else lang)
        histograms.append(
            None if common is None else np.append(common, len(ids) - common.sum())
        )
    return reference_langs, histograms
