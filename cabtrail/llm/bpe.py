"""Byte-pair encoding without replaying merges: a segmentation is the encoding
exactly when every pair of neighbouring tokens is *compatible*, that is, when no
merge would ever have crossed their border.

Tokens are ``str``. Byte-level vocabularies use Latin-1, one character a byte.
"""

from __future__ import annotations

import math

import ahocorasick

#: Memo tables are emptied at this many entries, so that memory stays bounded on any text.
MEMO_ENTRIES = 200_000

Edge = list[tuple[str, float]]


class MergeTable:
    """Ranked tokens (a lower rank merges first) with memoised border checks."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.finder = ahocorasick.Automaton()
        for token in ranks:
            self.finder.add_word(token, len(token))
        if ranks:
            self.finder.make_automaton()
        self._edges: dict[str, tuple[bool, Edge, Edge]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> tuple[list[str], Edge, Edge]:
        """Replay the merges of a short text: its tokens, and the symbols that stood at
        its left and right border, each with the rank of the merge that consumed it."""
        parts, left, right = list(text), [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, math.inf), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                break
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        left.append((parts[0], math.inf))
        right.append((parts[-1], math.inf))
        return parts, left, right

    def _borders(self, token: str) -> tuple[bool, Edge, Edge]:
        found = self._edges.get(token)
        if found is None:
            parts, left, right = self.merge(token)
            found = self._edges[token] = len(parts) == 1, left, right
        return found

    def reachable(self, token: str) -> bool:
        """Whether merging the token's own characters gives the token."""
        return self._borders(token)[0]

    def compatible(self, first: str, second: str) -> bool:
        """Whether ``first + second`` encodes to these two tokens."""
        known = self._pairs.get((first, second))
        if known is None:
            if len(self._pairs) >= MEMO_ENTRIES:
                self._pairs.clear()
            known = self._pairs[first, second] = self.no_merge_across(first, second)
        return known

    def no_merge_across(self, first: str, second: str) -> bool:
        """:meth:`compatible` for callers that remember the answer themselves."""
        own, _, ends = self._borders(first)
        other, starts, _ = self._borders(second)
        if not (own and other):
            return False
        i = j = 0
        while True:  # walk both borders forward in merge order
            (a, a_gone), (b, b_gone) = ends[i], starts[j]
            across = self.ranks.get(a + b, math.inf)
            # Of equal ranks the leftmost merge goes first.
            if across < a_gone and across <= b_gone and across != math.inf:
                return False
            if a_gone == b_gone == math.inf:
                return True
            if a_gone <= b_gone:
                i += 1
            else:
                j += 1

    def encode(self, text: str) -> list[str]:
        """The tokens of a text all of whose characters are tokens, in linear time.

        Takes the longest token at each place that is compatible with the one before,
        and steps back when none is; a place that has failed once is not tried again.
        """
        if text in self.ranks and self.reachable(text):
            return [text]
        greedy, before = [text[end - size + 1:end + 1] for end, size in self.finder.iter_long(text)], None
        for token in greedy:
            if not (self.reachable(token) if before is None else self.compatible(before, token)):
                break
            before = token
        else:  # the longest match everywhere, which is right for about half of all words
            if sum(map(len, greedy)) == len(text):
                return greedy
        longest = {end - size: size for end, size in self.finder.iter(text)}  # ends ascend, so the longest stays
        ranks, pairs, before = self.ranks, self._pairs, None
        out: list[str] = []
        dead, start, size = set(), 0, longest.get(-1, 0)
        while start < len(text):
            while size:
                end = start + size
                token = text[start:end]
                if token in ranks and end not in dead:
                    fits = pairs.get((before, token)) if out else self.reachable(token)
                    if self.compatible(before, token) if fits is None else fits:
                        break
                size -= 1
            if size:
                out.append(token)
                start, size, before = end, longest.get(end - 1, 0), token
            elif out:
                dead.add(start)
                size = len(out.pop())
                start, size, before = start - size, size - 1, out[-1] if out else None
            else:
                raise ValueError("a character of the text is not in the vocabulary")
        return out

    def prefix_tokens(self, text: str) -> tuple[list[int], list[str | None]]:
        """For every prefix length from 0: its exact token count, and its last token.

        The encoding of a prefix ends in the one token that is compatible with the last
        token of what stands before it, so each count follows from an earlier one. A
        character outside the vocabulary counts as its UTF-8 bytes and joins nothing.
        """
        ending: list[list[int]] = [[] for _ in range(len(text) + 1)]
        for end, size in self.finder.iter(text):
            ending[end + 1].append(size)
        counts, last = [0], [None]
        for end in range(1, len(text) + 1):
            for size in ending[end]:
                before = last[end - size]
                token = text[end - size:end]
                if self.reachable(token) if before is None else self.compatible(before, token):
                    counts.append(counts[end - size] + 1)
                    last.append(token)
                    break
            else:
                counts.append(counts[end - 1] + len(text[end - 1].encode("utf-8")))
                last.append(None)
        return counts, last
