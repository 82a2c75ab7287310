"""A trie over one shard of sorted conversations, implemented as a ternary search tree (Bentley and Sedgewick, 1997).

Each tree node is a trie node. Its ``equal`` link points to one of its children, and the ``lower`` and ``higher`` links
arrange siblings in a binary search tree keyed by turn id.

A prefix may span adjacent shards. Each shard receives the last path that precedes it, so it can tell which nodes are
new. Every child, leaf and first occurrence of a turn is then counted in exactly one shard, so the statistics of a node
that spans several shards can be summed.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile

NODE_SCHEMA = (
    "conv_id bigint, depth bigint, turn_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, parent_conv_id bigint, key binary, parent_key binary, ends array<bigint>"
)


@dataclass(frozen=True)
class Path:
    """A sequence of turns: their ids, their text lengths, and the conversations with exactly this sequence."""

    turn_ids: Sequence[int]
    lengths: Sequence[int]
    conv_ids: list[int]


class Node:
    """A trie node for one prefix. Holds this shard's partial statistics after :meth:`TernaryTree.summarize`."""

    __slots__ = (
        "turn_id",
        "length",
        "parent",
        "depth",
        "lower",
        "equal",
        "higher",
        "ends",
        "key",
        "is_new",
        "was_leaf",
        "first",
        "members",
        "children",
        "leaves",
        "saved",
    )

    def __init__(
        self, parent: Node | None = None, turn_id: int | None = None, length: int = 0
    ) -> None:
        self.turn_id = turn_id
        self.length = length
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.lower = self.equal = self.higher = self.key = self.first = None
        self.ends: Sequence[int] = ()
        self.is_new = self.was_leaf = True
        self.members = self.children = self.leaves = self.saved = 0

    def child(self, turn_id: int, length: int) -> Node:
        """Return the child for ``turn_id``, inserting it if it does not exist."""
        previous, link = self, "equal"
        while (node := getattr(previous, link)) and node.turn_id != turn_id:
            previous = node
            link = "lower" if turn_id < node.turn_id else "higher"
        if node is None:
            setattr(previous, link, node := Node(self, turn_id, length))
        return node


class TernaryTree:
    """A tree of distinct ``paths`` in ascending order. Medians are inserted first to keep the sibling trees shallow."""

    def __init__(self, paths: Sequence[Path]) -> None:
        self.root, self._paths = Node(), paths
        ranges = deque([(0, len(paths))])
        while ranges:
            low, high = ranges.popleft()
            if low < high:
                median = (low + high) // 2
                self.nodes_on(paths[median])[-1].ends = paths[median].conv_ids
                ranges += [(low, median), (median + 1, high)]

    def nodes_on(self, path: Path) -> list[Node]:
        """Return the root and the node for each prefix of ``path``, inserting any missing nodes."""
        turns = zip(path.turn_ids, path.lengths)
        return list(
            accumulate(turns, lambda node, turn: node.child(*turn), initial=self.root)
        )

    def summarize(self, before: Sequence[int] | None) -> Iterator[tuple]:
        """Yield a ``NODE_SCHEMA`` row per node, given the turn ids of the last path ``before`` this shard, if any.

        Nodes that may also appear in an adjacent shard carry a ``key``, which is a hash of their prefix.
        """
        self._mark_boundaries(before)
        nodes = list(self._traverse())
        for node in reversed(nodes):
            _finalize_node(node)
        for node in nodes:
            parent_conv_id, parent_key = (
                (node.parent.first, node.parent.key) if node.parent else (None, None)
            )
            stats = node.members, node.children, node.leaves, node.saved
            yield node.first, node.depth, node.turn_id, *stats, parent_conv_id, node.key, parent_key, node.ends

    def _mark_boundaries(self, before: Sequence[int] | None) -> None:
        _assign_node_keys(self.nodes_on(self._paths[-1]))
        if before is not None:
            pairs = zip(self.nodes_on(self._paths[0]), [None, *before])
            common_prefix = [
                node
                for node, _ in takewhile(lambda pair: pair[0].turn_id == pair[1], pairs)
            ]
            _assign_node_keys(common_prefix)
            for node in common_prefix:
                node.is_new, node.was_leaf = False, node.depth == len(before)

    def _traverse(self) -> Iterator[Node]:
        """Yield all nodes in pre-order. Uses a stack because long conversations could exceed the recursion limit."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            stack += filter(None, (node.higher, node.equal, node.lower))
            yield node


def _assign_node_keys(nodes: Sequence[Node]) -> None:
    hasher = hashlib.blake2b(digest_size=16)
    for node in nodes:
        hasher.update(f"{node.turn_id},".encode())
        node.key = hasher.digest()


def _finalize_node(node: Node) -> None:
    """Add a node's own counts to those aggregated from its children, and propagate the totals to its parent.

    Every new node is counted as a leaf. The shard in which it gets its first child subtracts that count again.
    """
    node.members += len(node.ends)
    node.first = min(
        conv_id for conv_id in (node.first, *node.ends) if conv_id is not None
    )
    node.leaves += node.is_new - (node.was_leaf and node.equal is not None)
    node.saved += (node.members - node.is_new) * node.length
    if parent := node.parent:
        parent.first = (
            node.first if parent.first is None else min(parent.first, node.first)
        )
        parent.members += node.members
        parent.children += node.is_new
        parent.leaves += node.leaves
        parent.saved += node.saved
