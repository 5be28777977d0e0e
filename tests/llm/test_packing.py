"""Tests for document tokenization, chunking and sequence packing."""

import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stepflow.llm.packing import assemble_sequences, best_fit, tokenize_and_split, pack
from stepflow.llm.queries import packed_pieces
from stepflow.llm.tables import tokenizer_file
from stepflow.llm.tokenizer import ID_TYPE, TextEncoder
from stepflow.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
)
from tests.support import keyed, rows_of


def sequence_loads(packed_rows: list[dict], capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that it is contiguous and within capacity."""
    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"] or 0
    assert max(loads.values()) <= capacity
    return list(loads.values())


def make_lengths_df(spark, lengths):
    return literal_table(spark, enumerate(lengths), "item INT, length BIGINT")


@settings(deadline=None, max_examples=300)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x52F))
    | st.text("ab'st 1.\n\t\xa0\x1cé")
)
def test_token_ids_match_tokenizers_library(encoder, tokenizer, text):
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_unicode_pretokenization_matches_tokenizers_library(encoder, tokenizer):
    code_points = [
        *range(0x530),
        *range(0x1E00, 0x2070),
        *range(0x3000, 0x3100),
        0x4E00,
        0xD7A3,
    ]
    text = "".join(f"a{c}1{c}.{c}  {c} " for c in map(chr, code_points))
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_chunked_encoding_of_long_text_preserves_token_ids(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr("stepflow.llm.tokenizer._STRETCH", 7)
    parts = [
        "a",
        "'s",
        "12",
        ".",
        " ",
        " ",
        "\n",
        "\t",
        "\x85",
        "\x1c",
        "😀",
        "<|endoftext|>",
    ]
    text = "".join(Random(0).choices(parts, k=20_000))
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_handles_special_tokens_and_alternative_vocabulary(encoder):
    text = "Stop <|endoftext|> here"
    assert 50256 in encoder.encode(text)
    assert 50256 not in TextEncoder(tokenizer_file("byte_bpe_50k.json"), True).encode(
        text
    )
    path = tokenizer_file("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(text).tolist() == expected


def test_best_fit_selects_tightest_bin():
    assert best_fit([7, 6, 3, 4, 2], 10) == ([0, 1, 0, 1, 4], [0, 0, 7, 6, 0])


def test_documents_round_trip_through_packed_sequences(
    spark, encoder, tokenizer, as_if_huge
):
    boundary_texts = [" the" * n for n in (30, 31, 32, 63)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_prose(Random(0), 3000),
        "x" * 500,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "without an id")]
    documents_df = make_documents_df(spark, rows, "ids", "length", "item")
    packed_df = pack(
        tokenize_and_split(documents_df, encoder, 32), 32, cell_items=64, fan_in=2
    )
    sequences = keyed(assemble_sequences(packed_df), "sequence_id")
    pieces = rows_of(packed_df)
    assert sorted(sequence_loads(pieces, 32)) == sorted(
        s["n_tokens"] for s in sequences.values()
    )

    actual, expected = Counter(), Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], ID_TYPE)[
            piece["offset"] :
        ]
        for position, token in enumerate(
            ids[: piece["length"]].tolist(), piece["start"]
        ):
            actual[piece["doc_id"], position, token] += 1
        assert piece["length"] == 32 or piece["piece"] == 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, *entry) for entry in enumerate(ids))
    assert actual == expected


def test_merges_underfull_bins_across_partitions(spark):
    packed_rows = rows_of(
        pack(make_lengths_df(spark, [1] * 100), 1000, cell_items=8, fan_in=4)
    )
    assert sequence_loads(packed_rows, 1000) == [100]
    assert sorted(row["item"] for row in packed_rows) == list(range(100))


def test_no_mergeable_bins_remain_when_many_are_underfull(spark):
    rng = Random(0)
    lengths = [rng.randint(330, 700) for _ in range(2000)]
    packed_rows = rows_of(
        pack(make_lengths_df(spark, lengths), 1000, cell_items=8, fan_in=8)
    )
    loads = sorted(sequence_loads(packed_rows, 1000))
    assert loads[0] + loads[1] > 1000 and sum(loads) == sum(lengths)


def test_hierarchical_packing_is_within_2_percent_of_global_best_fit(spark):
    lengths = Random(1).choices(range(1, 800), k=2000)
    packed_rows = rows_of(
        pack(make_lengths_df(spark, lengths), 1000, cell_items=250, fan_in=2)
    )
    loads = sequence_loads(packed_rows, 1000)
    reference_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in reference_loads if load + length <= 1000]
        if candidate_loads:
            reference_loads.remove(max(candidate_loads))
        reference_loads.append(max(candidate_loads, default=0) + length)
    assert len(loads) <= 1.02 * len(reference_loads)


def test_unmergeable_bins_become_separate_sequences(spark):
    lengths = [6] * 60 + [None, 0]
    packed_rows = rows_of(
        pack(make_lengths_df(spark, lengths), 10, cell_items=16, fan_in=4)
    )
    assert len(packed_rows) == 62 and sequence_loads(packed_rows, 10) == [6] * 60


def test_raises_when_item_exceeds_capacity(spark):
    with pytest.raises(Exception, match="capacity of 10"):
        pack(make_lengths_df(spark, [11]), 10)


def test_empty_input_returns_no_sequences(spark, encoder):
    assert not rows_of(
        assemble_sequences(
            pack(tokenize_and_split(make_documents_df(spark, []), encoder))
        )
    )


def test_packed_pieces_preserves_tokens_with_near_full_utilization(
    spark, medium_tables, tokenizer
):
    pieces = rows_of(packed_pieces(spark, medium_tables))
    doc_ids, texts = zip(
        *read_stored_rows(medium_tables, "documents", "doc_id", "text")
    )
    encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(token_ids.tobytes())
    loads = sequence_loads(pieces, 2048)
    assert sum(loads) == sum(map(len, ids_by_doc.values()))
    assert len(loads) <= 1.005 * ceil(sum(loads) / 2048)
