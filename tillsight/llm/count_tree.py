"""A segment tree of character and token counts over the chunks of a text."""

from typing import NamedTuple


class Leaves(NamedTuple):
    """Character and token counts of consecutive text chunks."""

    chars: list[int]
    tokens: list[int]


class LeafRange(NamedTuple):
    """Leaf nodes ``first`` to ``last`` inclusive, covering the character range ``[start, end)``."""

    first: int
    last: int
    start: int
    end: int


class CountTree(NamedTuple):
    """Array-backed tree rooted at node 1. Node ``n`` sums nodes ``2n`` and ``2n + 1``; leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Leaves) -> "CountTree":
        width = 1 << max(len(leaves.chars) - 1, 0).bit_length()
        tree = cls(
            *([0] * width + values + [0] * (width - len(values)) for values in leaves)
        )
        tree._add_up(width, 2 * width - 1)
        return tree

    def around(self, start: int, end: int) -> LeafRange:
        """Return the leaves covering a character range plus one character on each side.

        A pre-token boundary depends only on the two adjacent characters, so both ends of the returned region
        remain boundaries after any edit to the range.
        """
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(max(min(end, self.chars[1] - 1), 0))
        return LeafRange(first, last, region_start, last_start + self.chars[last])

    def replaced(self, region: LeafRange, leaves: Leaves) -> "CountTree":
        """Replace a region's leaves and return the tree: updated in place if the new leaves fit, otherwise rebuilt."""
        padding = region.last + 1 - region.first - len(leaves.chars)
        if padding < 0:
            width = len(self.chars) // 2
            chars, tokens = (
                old[width : region.first] + new + old[region.last + 1 :]
                for old, new in zip(self, leaves)
            )
            return CountTree.over(
                Leaves(
                    [n for n in chars if n],
                    [count for count, n in zip(tokens, chars) if n],
                )
            )
        for sums, values in zip(self, leaves):
            sums[region.first : region.last + 1] = values + [0] * padding
        self._add_up(region.first, region.last)
        return self

    def _leaf_at(self, char_index: int) -> tuple[int, int]:
        """Return the leaf containing ``char_index`` and that leaf's start offset."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if char_index >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _add_up(self, first: int, last: int) -> None:
        """Recompute the sums for all ancestors of leaves ``first`` to ``last``."""
        while first > 1:
            first, last = first // 2, last // 2
            for sums in self:
                sums[first : last + 1] = [
                    sums[2 * node] + sums[2 * node + 1]
                    for node in range(first, last + 1)
                ]
