"""A compressed radix trie that tracks the occurrence count and minimum ID of each byte-string key."""

from collections.abc import Iterator
from typing import Any, NamedTuple

# Approximate memory overhead per node, including its entry in the parent's dict but excluding its label bytes.
NODE_BYTES = 250
# End-of-key marker, used when one key is a prefix of another. It ensures that every terminal node is a leaf.
_END = b""


class Entry(NamedTuple):
    key: bytes
    owner: Any
    copies: int


class _Node:
    """A trie node.

    Internal nodes have ``children`` keyed by the first byte of each label, terminal nodes have a ``copies`` count,
    and stubs for spilled subtrees have neither.
    """

    __slots__ = ("children", "copies", "label", "owner")

    def __init__(
        self,
        label: bytes,
        children: dict | None = None,
        owner: Any = None,
        copies: int = 0,
    ):
        self.label = label
        self.children = children
        self.owner = owner
        self.copies = copies


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def _iter_entries(node: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(node, prefix)]
    while stack:
        node, prefix = stack.pop()
        path = prefix + node.label
        if node.copies:
            yield Entry(path, node.owner, node.copies)
        elif node.children:
            stack.extend((child, path) for child in node.children.values())


class PatriciaTrie:
    """A trie with bytewise key comparison. ``size`` estimates memory use in bytes; ``terminals`` counts distinct keys."""

    def __init__(self) -> None:
        self._root = _Node(b"", {})
        self.size = self.terminals = 0

    def __iter__(self) -> Iterator[Entry]:
        return _iter_entries(self._root, b"")

    def insert(self, key: bytes, record_id: Any, copies: int) -> bool:
        """Add ``copies`` occurrences of a key. Return False without counting them if its subtree was spilled."""
        node, depth = self._root, 0
        while node.children is not None:
            branch = key[depth : depth + 1]
            child = node.children.get(branch)
            if child is None:
                node.children[branch] = _Node(key[depth:], None, record_id, copies)
                self.size += len(key) - depth + NODE_BYTES
                self.terminals += 1
                return True
            extends_past_terminal = child.copies and depth + len(child.label) < len(key)
            if extends_past_terminal or not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                prefix, child.label = (
                    child.label[:prefix_length],
                    child.label[prefix_length:],
                )
                child = node.children[branch] = _Node(
                    prefix, {child.label[:1] or _END: child}
                )
                self.size += NODE_BYTES
            node, depth = child, depth + len(child.label)
        if not node.copies:
            return False
        node.copies += copies
        if record_id is not None and (node.owner is None or record_id < node.owner):
            node.owner = record_id
        return True

    def spill(self) -> Iterator[Entry]:
        """Evict subtrees holding about half of the bytes and yield their entries, leaving stubs that reject inserts.

        At least one key is retained, so every trie fully aggregates some of its input and progress is guaranteed.
        """
        subtree_bytes = self._weights()
        bytes_to_spill = subtree_bytes[self._root] / 2
        stack = [(self._root, b"")]
        while stack and bytes_to_spill > 0 and self.terminals > 1:
            node, prefix = stack.pop()
            if node.children and subtree_bytes[node] > bytes_to_spill:
                path = prefix + node.label
                stack.extend(
                    (child, path)
                    for child in sorted(node.children.values(), key=subtree_bytes.get)
                )
            elif subtree_bytes[node]:
                yield from self._cut(node, prefix)
                bytes_to_spill -= subtree_bytes[node]

    def _weights(self) -> dict[_Node, int]:
        """Return the total size in bytes of the terminal nodes in each node's subtree."""
        nodes, subtree_bytes = _subtree(self._root), {}
        for node in reversed(nodes):
            terminal_bytes = len(node.label) + NODE_BYTES if node.copies else 0
            subtree_bytes[node] = terminal_bytes + sum(
                map(subtree_bytes.get, (node.children or {}).values())
            )
        return subtree_bytes

    def _cut(self, node: _Node, prefix: bytes) -> Iterator[Entry]:
        for entry in _iter_entries(node, prefix):
            self.terminals -= 1
            yield entry
        self.size -= (
            sum(len(descendant.label) + NODE_BYTES for descendant in _subtree(node))
            - NODE_BYTES
        )
        node.label, node.children, node.copies = node.label[:1], None, 0


def _subtree(root: _Node) -> list[_Node]:
    """Return a node and all its descendants in breadth-first order, so parents precede their children."""
    nodes = [root]
    for node in nodes:
        nodes.extend((node.children or {}).values())
    return nodes
