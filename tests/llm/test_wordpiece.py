"""Tests for PieceAutomaton token counts against the tokenizers library's WordPiece model."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from stepflow.llm.queries import token_counts
from stepflow.llm.tables import tokenizer_file
from stepflow.llm.wordpiece import PieceAutomaton, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def make_wordpiece_model(tokens) -> WordPiece:
    vocab = {token: token_id for token_id, token in enumerate({"[UNK]", *tokens})}
    return WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**6)


def reference_token_counts(model: WordPiece, text: str | None) -> dict:
    pieces = [
        token.value for word in split_words(text) for token in model.tokenize(word)
    ]
    return {
        "n_words": len(split_words(text)),
        "n_tokens": len(pieces),
        "n_unknown": pieces.count("[UNK]"),
    }


PIECES = st.sets(st.text("abé", min_size=1, max_size=5), max_size=12)


@settings(deadline=None, max_examples=500)
@given(
    PIECES, PIECES, st.text("abé#", min_size=1, max_size=4) | st.text("ab", min_size=1)
)
def test_counts_match_greedy_wordpiece(initial_pieces, continuation_pieces, word):
    tokens = [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    expected = reference_token_counts(make_wordpiece_model(tokens), word)
    actual = PieceAutomaton.from_vocabulary(tokens).count(word)
    assert actual == expected["n_tokens"] - expected["n_unknown"]


def test_failed_long_match_emits_multiple_pieces():
    automaton = PieceAutomaton.from_vocabulary(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert [automaton.count(word) for word in ("abcdz", "abcdx", "abcdy", "abcd")] == [
        4,
        1,
        3,
        0,
    ]


def test_counts_long_word_without_quadratic_backtracking():
    automaton = PieceAutomaton(["a"], ["a", "a" * 5000 + "b"])
    assert automaton.count("a" * 300_000) == 300_000


def test_counts_tokens_per_document(spark, as_if_huge):
    tokens = [
        "the",
        "same",
        "in",
        "##ine",
        "##.",
        *"aeinorstl",
        *(f"##{c}" for c in "aeinorstl"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(Random(0), 30_000)),
        (3, "one"),
    ]
    documents_df = make_documents_df(spark, rows, "counts", "n_tokens")
    model = make_wordpiece_model(tokens)
    expected = [
        row | reference_token_counts(model, row["text"])
        for row in rows_of(documents_df)
    ]
    automaton = PieceAutomaton.from_vocabulary(tokens)
    assert_same_rows(rows_of(count_tokens(documents_df, automaton)), expected)
    assert not rows_of(count_tokens(make_documents_df(spark, []), automaton))


def test_token_counts_match_reference_with_public_vocabulary(spark, small_tables):
    processor = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    # Skip the first 259 ids, which are special tokens and byte tokens.
    pieces = processor.id_to_piece(list(range(259, len(processor))))
    initial_pieces = [piece.removeprefix("▁") for piece in pieces]
    model = make_wordpiece_model(
        [*initial_pieces, *(f"##{piece}" for piece in pieces if piece[0] != "▁")]
    )
    expected = [
        {"doc_id": doc_id} | reference_token_counts(model, text)
        for doc_id, text in read_stored_rows(
            small_tables, "documents", "doc_id", "text"
        )
    ]
    assert_same_rows(rows_of(token_counts(spark, small_tables)), expected)
