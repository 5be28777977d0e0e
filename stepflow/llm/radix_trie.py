"""A radix trie keyed by full text, whose terminal nodes store the rows with the smallest id."""

from collections.abc import Iterator
from math import inf

Rows = dict[tuple, int]
"""Maps each row to its occurrence count."""

# Estimated memory overhead per node, excluding its edge label.
NODE_BYTES = 600


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


class _Node:
    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, _Node] = {}
        self.least_id: float = inf
        self.rows: Rows = {}


class RadixTrie:
    """A compressed trie that stores common prefixes once and compares texts byte for byte."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.n_bytes = 0

    def offer(self, text: bytes, doc_id: int | None, row: tuple, count: int) -> Rows:
        """Insert a row and return any newly identified duplicates (same text, larger id).

        Rows tied for the smallest id are all kept. Null ids sort last.
        """
        terminal = self._terminal(text)
        sort_key = inf if doc_id is None else doc_id
        if sort_key > terminal.least_id:
            return {row: count}
        evicted = {}
        if sort_key < terminal.least_id:
            evicted, terminal.rows, terminal.least_id = terminal.rows, {}, sort_key
        terminal.rows[row] = terminal.rows.get(row, 0) + count
        return evicted

    def __iter__(self) -> Iterator[tuple[bytes, Rows]]:
        """Yield each distinct text with its smallest-id rows, in no particular order."""
        path, stack = bytearray(), [(0, self._root)]
        while stack:
            depth, node = stack.pop()
            path[depth:] = node.edge
            if node.rows:
                yield bytes(path), node.rows
            stack += [(len(path), child) for child in node.children.values()]

    def _terminal(self, text: bytes) -> _Node:
        node, depth = self._root, 0
        while depth < len(text):
            child = node.children.get(text[depth])
            if child is None:
                child = node.children[text[depth]] = _Node(text[depth:])
                self.n_bytes += len(child.edge) + NODE_BYTES
            elif not text.startswith(child.edge, depth):
                prefix_len = common_prefix_length(
                    child.edge, text[depth : depth + len(child.edge)]
                )
                split_node = node.children[text[depth]] = _Node(child.edge[:prefix_len])
                child.edge = child.edge[prefix_len:]
                split_node.children[child.edge[0]] = child
                child = split_node
                self.n_bytes += NODE_BYTES
            node, depth = child, depth + len(child.edge)
        return node
