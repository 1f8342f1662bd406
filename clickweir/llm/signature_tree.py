"""Set signature trees and a dual-tree traversal for finding pairs of similar leaves."""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np

# Sentinel label for a node whose sets are not all known to be in one connected component.
MIXED = -1


class Signature(NamedTuple):
    """Summary of the sets in a subtree, used for pruning.

    ``bits`` is the bitwise OR of their token bitmaps, and ``slack`` bounds the tokens any set lost
    to collisions. ``smallest`` is the minimum set size, and ``largest_shared`` bounds the tokens
    any set shares with others. ``label`` is their common connected component, or ``MIXED``.
    """

    bits: int
    slack: int
    smallest: int
    largest_shared: int
    label: int

    def merged(self, other: "Signature") -> "Signature":
        """Return a signature that covers the sets of both nodes."""
        return Signature(
            self.bits | other.bits,
            max(self.slack, other.slack),
            min(self.smallest, other.smallest),
            max(self.largest_shared, other.largest_shared),
            self.label if self.label == other.label else MIXED,
        )

    def may_link(self, other: "Signature", threshold: Fraction) -> bool:
        """Return whether the Jaccard upper bound allows a new edge. Exact for lossless leaves."""
        if self.label == other.label != MIXED:
            return False
        bitmap_bound = (self.bits & other.bits).bit_count() + min(
            self.slack, other.slack
        )
        overlap = min(bitmap_bound, self.largest_shared, other.largest_shared)
        union = max(self.smallest, overlap) + max(other.smallest, overlap) - overlap
        return overlap * threshold.denominator >= union * threshold.numerator


def bitmap(flags: np.ndarray) -> int:
    """Pack a boolean array into an integer bitmap."""
    return int.from_bytes(np.packbits(flags).tobytes())


@dataclass(eq=False)
class Node:
    """A signature tree node. Once all its leaves are connected, ``label`` is one of their labels."""

    signature: Signature
    label: int
    children: Sequence["Node"] = ()

    @classmethod
    def over(cls, leaves: Sequence[Signature]) -> "Node":
        """Build a binary tree in which leaves with similar bitmaps and sizes are adjacent."""
        sorted_leaves = sorted(leaves, key=operator.attrgetter("bits", "smallest"))
        level = [cls(leaf, leaf.label) for leaf in sorted_leaves]
        while len(level) > 1:
            level = [cls._parent(level[i : i + 2]) for i in range(0, len(level), 2)]
        return level[0]

    @classmethod
    def _parent(cls, children: list["Node"]) -> "Node":
        signature = reduce(Signature.merged, (child.signature for child in children))
        return (
            cls(signature, signature.label, children)
            if len(children) > 1
            else children[0]
        )


class DualTreeTraversal:
    """Traverses two trees together, pruning node pairs that cannot produce a new edge.

    With ``connecting``, union-find is used to skip edges between already connected leaves. A group
    of duplicates then takes linear time, and the components match those of the full edge list.
    """

    def __init__(self, threshold: Fraction, connecting: bool):
        self._threshold = threshold
        self._connecting = connecting
        self._parents: dict[int, int] = {}

    def links(self, left: Node, right: Node) -> list[tuple[int, int]]:
        """Return label pairs, smaller first. With ``connecting``, that is the component's minimum."""
        edges = list(self._visit(left, right))
        return (
            [(self._root(label), label) for _, label in edges]
            if self._connecting
            else edges
        )

    def _visit(self, left: Node, right: Node) -> Iterator[tuple[int, int]]:
        if self._are_connected(left, right):
            return
        if not left.signature.may_link(right.signature, self._threshold):
            return
        if left is right:
            first, second = left.children
            pairs = [(first, first), (second, second), (first, second)]
        elif left.children or right.children:
            pairs = [
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            ]
        else:
            smaller, larger = sorted((self._root(left.label), self._root(right.label)))
            if self._connecting:
                self._parents[larger] = smaller
            yield smaller, larger
            return
        for pair in pairs:
            yield from self._visit(*pair)
        for node in (left, right):
            if node.label == MIXED and self._are_connected(*node.children):
                node.label = node.children[0].label

    def _are_connected(self, left: Node, right: Node) -> bool:
        return left.label != MIXED and self._root(left.label) == self._root(right.label)

    def _root(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = label = self._parents.get(parent, parent)
        return label
