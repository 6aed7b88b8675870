"""A compressed radix trie over byte strings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

# Approximate Python memory overhead per node and per stored id.
_NODE_BYTES = 400
_MEMBER_BYTES = 40


@dataclass
class Terminal:
    """The ids stored under one key (``members``) and the smallest non-null id among them (``owner``)."""

    members: list[int | None] = field(default_factory=list)
    owner: int | None = None

    def add(self, members: Sequence[int | None]) -> None:
        """Append ids and update ``owner``."""
        self.members.extend(members)
        self.owner = min(
            (member for member in (self.owner, *members) if member is not None),
            default=None,
        )


@dataclass
class _Node:
    edge: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    terminal: Terminal | None = None


class PatriciaTrie:
    """Maps byte strings to terminals, storing each shared prefix once. ``size`` is the estimated memory use in bytes."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.size = 0

    def insert(self, key: bytes, members: Sequence[int | None]) -> None:
        """Add ids to the terminal for ``key``."""
        node, offset = self._root, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = node.children[key[offset]] = _Node(key[offset:])
                self.size += _NODE_BYTES + len(child.edge)
            elif not key.startswith(child.edge, offset):
                prefix_len = _common_prefix_length(child.edge, key, offset)
                split_node = node.children[key[offset]] = _Node(
                    child.edge[:prefix_len], {child.edge[prefix_len]: child}
                )
                child.edge = child.edge[prefix_len:]
                child = split_node
                self.size += _NODE_BYTES
            node, offset = child, offset + len(child.edge)
        node.terminal = node.terminal or Terminal()
        node.terminal.add(members)
        self.size += _MEMBER_BYTES * len(members)

    def drain(self) -> Iterator[tuple[bytes, Terminal]]:
        """Empty the trie, yielding ``(key, terminal)`` pairs depth-first and freeing each subtree once visited."""
        stack = [(b"", self._root)]
        self._root, self.size = _Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.edge
            if node.terminal:
                yield key, node.terminal
            stack.extend((key, child) for child in node.children.values())


def _common_prefix_length(edge: bytes, key: bytes, start: int) -> int:
    """Binary search for the common prefix length of ``edge`` and ``key[start:]``. ``edge`` must not match in full."""
    low, high = 0, len(edge)
    while high - low > 1:
        mid = (low + high) // 2
        if key.startswith(edge[low:mid], start + low):
            low = mid
        else:
            high = mid
    return low
