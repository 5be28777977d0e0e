"""Count WordPiece tokens in linear time with a longest-match automaton (Song et al., 2021).

Greedy tokenization takes the longest piece that starts a word, then repeatedly takes the longest
continuation piece. The automaton is a trie over the vocabulary. When a node has no edge for the
next character, its failure link points to the node for the suffix that remains after popping the
longest matching pieces, and the node stores how many pieces are popped. Matching never backtracks
over the input or materializes the pieces.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stepflow.functions.columns import unique_column_name
from stepflow.llm.batches import Words, text_slices

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START, _CONTINUATION, _NO_LINK = 0, 1, -1
# Prefix that marks a word-initial piece in a SentencePiece vocabulary.
_SPACE_MARKER = "▁"
_CHUNK_BYTES = 16 << 20


class PieceAutomaton:
    """Longest-match automaton over word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_CONTINUATION, piece) for piece in continuation_pieces if piece
        }
        self._failure = [_NO_LINK] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_nodes)

    @classmethod
    def from_vocabulary(
        cls, tokens: Iterable[str], prefix: str = "##"
    ) -> "PieceAutomaton":
        """Build from a WordPiece vocabulary in which ``prefix`` marks continuation pieces."""
        tokens = list(tokens)
        return cls(
            tokens,
            (token[len(prefix) :] for token in tokens if token.startswith(prefix)),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceAutomaton":
        """Build from a SentencePiece model, excluding control, unknown and byte pieces.

        Any remaining piece may start a word.
        """
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        return cls(
            (piece.removeprefix(_SPACE_MARKER) for piece in pieces),
            (piece for piece in pieces if not piece.startswith(_SPACE_MARKER)),
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces += pop_counts[node]
                node = failure_links[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][character]
        while node != _CONTINUATION:
            n_pieces += pop_counts[node]
            node = failure_links[node]
            if node == _NO_LINK:
                return 0
        return n_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pop counts breadth-first, as each depends on shallower nodes."""
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUATION, 1
                    continue
                link = self._failure[parent]
                n_pieces = self._popped[parent]
                while link != _NO_LINK and character not in self._edges[link]:
                    link, n_pieces = self._failure[link], n_pieces + self._popped[link]
                if link != _NO_LINK:
                    self._failure[node], self._popped[node] = (
                        self._edges[link][character],
                        n_pieces,
                    )


def count_tokens(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for the full ``text``, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty text has zero counts. All rows are preserved, and
    existing columns with these names are overwritten. Empty input produces empty output.
    """

    def count_slice(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        n_pieces = np.fromiter(map(automaton.count, distinct_words), np.int64)
        totals = (
            words.counts,
            words.total(np.maximum(n_pieces, 1)),
            words.total(n_pieces == 0),
        )
        return pa.StructArray.from_arrays(list(map(pa.array, totals)), _COUNT_COLUMNS)

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = text_slices(texts, _CHUNK_BYTES)
            yield pa.concat_arrays(
                [count_slice(texts[row_slice]) for row_slice in slices]
            )

    temp_col = unique_column_name(documents, "counts")
    counts_df = documents.withColumn(temp_col, compute_counts("text"))
    return counts_df.withColumns(
        {name: F.col(temp_col)[name] for name in _COUNT_COLUMNS}
    ).drop(temp_col)
