"""Streaming Viterbi search for the minimum-cost segmentation, without buffering the whole input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

# Maps each boundary to the cost of the best path to it and that path's last piece (backpointer).
_Lattice = dict[int, tuple[float, str]]


class _TrieNode:
    """An Aho-Corasick state: the longest suffix of the input so far that is a prefix of a piece.

    ``longer`` holds the child nodes, ``shorter`` is the failure link, and ``endings`` lists the
    pieces that end at this state.
    """

    __slots__ = ("endings", "length", "longer", "shorter")

    def __init__(self, length: int, failure_link: _TrieNode | None) -> None:
        self.length, self.shorter = length, failure_link
        self.longer: dict[str, _TrieNode] = {}
        self.endings: tuple[tuple[int, str, float], ...] = (
            failure_link.endings if failure_link else ()
        )


class StreamingViterbi:
    """Find the segmentation with the lowest total ``costs`` whose transitions pass ``may_follow``.

    The first piece is treated as following the empty string. A character that no piece matches is
    emitted on its own, at ``fallback_cost``. Ties go to the path with the longest last piece. Only
    one path is kept per boundary, so ``may_follow`` must either allow all pairs or permit only one
    path to each boundary.
    """

    def __init__(
        self,
        costs: Mapping[str, float],
        fallback_cost: float,
        may_follow: Callable[[str, str], bool] = lambda prev_piece, piece: True,
    ) -> None:
        self._longest = max(map(len, costs), default=1)
        self._fallback_cost = fallback_cost
        self._may_follow = may_follow
        self._empty_window = _build_automaton(costs)

    def segment(self, characters: Iterable[str]) -> Iterator[list[str]]:
        """Yield lists of pieces once further input can no longer change them.

        The automaton state tracks the partially matched pieces, so its depth never exceeds the
        length of the longest piece. Every future path passes through the start of one of these
        matches. Once the backpointers from all those starts converge on one boundary, the pieces
        before it are emitted and pruned from the lattice.
        """
        node = self._empty_window
        may_follow = self._may_follow
        lattice: _Lattice = {0: (0.0, "")}
        best_cost = 0.0
        end = 0
        committed = 0
        next_check = self._longest
        for end, character in enumerate(characters, 1):
            while character not in node.longer and node.shorter:
                node = node.shorter
            node = node.longer.get(character, node)

            best_cost = best_cost + self._fallback_cost
            best_piece = character
            for length, piece, piece_cost in node.endings:
                prev_cost, prev_piece = lattice[end - length]
                if prev_cost + piece_cost < best_cost and may_follow(prev_piece, piece):
                    best_cost = prev_cost + piece_cost
                    best_piece = piece
            lattice[end] = best_cost, best_piece

            if end >= next_check:
                convergence_point = _find_convergence_point(lattice, node, end)
                yield _backtrack(lattice, committed, convergence_point)
                for boundary in range(committed, convergence_point):
                    del lattice[boundary]
                committed = convergence_point
                next_check = end + max(self._longest, end - convergence_point)
        yield _backtrack(lattice, committed, end)


def _build_automaton(costs: Mapping[str, float]) -> _TrieNode:
    """Build an Aho-Corasick automaton over the pieces and return its root.

    There is one node per piece prefix, listing the pieces that end there, longest first.
    """
    nodes = {"": _TrieNode(0, None)}
    prefixes = {piece[:end] for piece in costs for end in range(1, len(piece) + 1)}
    for prefix in sorted(prefixes, key=len):
        suffix = prefix[1:]
        while suffix not in nodes:
            suffix = suffix[1:]
        node = nodes[prefix] = _TrieNode(len(prefix), nodes[suffix])
        nodes[prefix[:-1]].longer[prefix[-1]] = node
        if prefix in costs:
            node.endings = ((len(prefix), prefix, costs[prefix]), *node.endings)
    return nodes[""]


def _find_convergence_point(lattice: _Lattice, node: _TrieNode | None, end: int) -> int:
    boundaries = set()
    while node:
        boundaries.add(end - node.length)
        node = node.shorter
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - len(lattice[latest][1]))
    return boundaries.pop()


def _backtrack(lattice: _Lattice, start: int, end: int) -> list[str]:
    reversed_pieces = []
    while end > start:
        _, piece = lattice[end]
        reversed_pieces.append(piece)
        end -= len(piece)
    return reversed_pieces[::-1]
