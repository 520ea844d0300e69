"""Exact token counts of every prefix of a text, for a SentencePiece BPE model.

The pieces of such a model never run from a character into the blank after it, so a text
falls into words that are counted on their own: a prefix costs the words before it plus a
prefix of one word. Counts of a word's prefixes come from dynamic programming over its
last tokens (:meth:`cabtrail.llm.bpe.MergeTable.prefix_tokens`). How many tokens a text
has, and where it must end to fit a budget, are then read off without encoding again.
"""

from __future__ import annotations

import math
import re
import sys
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb

from cabtrail.llm.batches import slices, with_columns
from cabtrail.llm.bpe import MergeTable

BLANK = "▁"
#: A word with the blanks before it, or the blanks that end a text.
WORD = re.compile(f"({BLANK}*)([^{BLANK}]+)|({BLANK}+)")
#: Bytes of distinct words that are counted side by side.
SIDE_BY_SIDE = 3_000_000
#: Fewer words than this are counted faster one by one.
FEW_WORDS = 50


def lone_blanks(last: list[str | None]) -> list[bool]:
    """Whether the blank that starts a word is a token of its own, for each prefix and its last token."""
    lone = [False, True]
    for end in range(2, len(last)):
        lone.append(lone[end - len(last[end] or " ")])
    return lone


class PrefixCounter:
    """Counts tokens as the model's own library does, without begin or end tokens."""

    def __init__(self, model: bytes):
        proto = model_pb.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        plain = spec.add_dummy_prefix and spec.escape_whitespaces and not (
            spec.remove_extra_whitespaces or spec.precompiled_charsmap)
        pieces = {p.piece: -p.score for p in proto.pieces if p.type == p.NORMAL}
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not plain or any(
                BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("needs a BPE model with plain blanks and no piece across a blank")
        ranks = {p: r for p, r in pieces.items() if p.strip(BLANK) or p == BLANK}
        self.table = MergeTable(ranks)
        self.tokens = list(ranks)
        self.sizes = np.fromiter(map(len, ranks), np.int32, len(ranks))
        self.finder = ahocorasick.Automaton()  # yields the place in ``tokens`` of each longer token
        self.single = np.full(sys.maxunicode + 1, -1, np.int32)  # that of each character
        for number, token in enumerate(ranks):
            if len(token) == 1:
                self.single[ord(token)] = number
            else:
                self.finder.add_word(token, number)
        if len(self.finder):
            self.finder.make_automaton()
        self.runs = {len(p) for p in pieces if not p.strip(BLANK)}

    def run_prefixes(self, blanks: int) -> list[int]:
        """Tokens of the first n of ``blanks`` blanks, for n from 0.

        Runs of any length rank alike, so the leftmost merges first.
        """
        parts: list[int] = []
        counts = [0]
        for _ in range(blanks):
            parts.append(1)
            while len(parts) > 1 and parts[-2] + parts[-1] in self.runs:
                parts.append(parts.pop() + parts.pop())
            counts.append(len(parts))
        return counts

    def word_prefixes(self, blanks: int, word: str) -> list[int]:
        """Tokens of ``blanks`` blanks and the first n characters of ``word``, for n from 1."""
        counts, last = self.table.prefix_tokens(BLANK + word)
        if blanks == 1:
            return counts[2:]
        # A blank that joins the word leaves the run before it.
        joined, whole = self.run_prefixes(blanks)[-2:]
        return [n + (whole - 1 if lone else joined) for n, lone in zip(counts[2:], lone_blanks(last)[2:])]

    def _fits(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token may follow the one before it (-1 if none)."""
        pairs, where = np.unique((before + 1).astype(np.int64) * len(self.tokens) + token, return_inverse=True)
        tokens, table = self.tokens, self.table
        fits = [table.compatible(tokens[first - 1], tokens[second]) if first else table.reachable(tokens[second])
                for first, second in zip(*(part.tolist() for part in np.divmod(pairs, len(tokens))))]
        return np.array(fits, bool)[where]

    def _side_by_side(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For a blank and each word: its tokens, and whether the blank is a token of its own.

        All words grow by one character at a time, as in :meth:`cabtrail.llm.bpe.MergeTable.prefix_tokens`.
        The few longest words are counted alone, so that the others need not wait for them.
        """
        text = BLANK + f" {BLANK}".join(words)  # no token has a plain blank
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        by_size = np.argsort(-sizes, kind="stable")
        longest = int(sizes[by_size[FEW_WORDS - 1]]) if len(words) >= FEW_WORDS else 0
        reaching = len(words) - np.cumsum(np.bincount(sizes))  # words longer than each size

        codes = np.frombuffer(text.encode("utf-32-le"), np.int32)
        matches = self.finder.iter(text) if len(self.finder) else ()
        found = np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2)
        length = (np.arange(len(text) + 1) - np.repeat(starts, sizes + 1)).astype(np.int32)[found[:, 0] + 1]
        found = found[np.argsort(length, kind="stable")]
        bounds = np.cumsum(np.bincount(length, minlength=longest + 1))
        counts = np.full(len(text) + 1, -1, np.int32)  # of the part of a word before each place
        last = np.full(len(text) + 1, -1, np.int32)
        lone = np.zeros(len(text) + 1, bool)
        counts[starts] = 0
        for size in range(1, longest + 1):
            at, token = found[bounds[size - 1]:bounds[size]].T
            at = at + 1
            start = at - self.sizes[token]
            fits = self._fits(last[start], token)
            at, start = at[fits], start[fits]
            last[at], counts[at], lone[at] = token[fits], counts[start] + 1, lone[start]
            here = starts[by_size[:reaching[size - 1]]] + size
            rest = here[counts[here] < 0]  # where no longer token fits, the character is one, or else its bytes are
            code = codes[rest - 1]
            last[rest], lone[rest] = self.single[code], lone[rest - 1]
            width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
            counts[rest] = counts[rest - 1] + np.where(last[rest] < 0, width, 1)
            if size == 1:
                lone[here] = True
        counts, lone = counts[ends], lone[ends]
        for i in np.flatnonzero(sizes > longest).tolist():
            prefixes, tokens = self.table.prefix_tokens(BLANK + words[i])
            counts[i], lone[i] = prefixes[-1], lone_blanks(tokens)[-1]
        return counts, lone

    def count_words(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The texts split at every blank, and the tokens of each part with the blanks before it.

        Each distinct word is counted once. A part is empty where blanks stand side by side; their
        tokens are added to the word that follows, or to the last part of the text.
        """
        by_text = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), BLANK, " "), " ")
        parts = by_text.flatten().dictionary_encode()
        words, order = parts.dictionary, parts.indices.to_numpy()
        found = [self._side_by_side(words.slice(start, end - start).to_pylist()) for start, end in slices(words, SIDE_BY_SIDE)]
        counts, lone = (np.concatenate(part)[order] for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, bool))
        counts = counts.astype(np.int64)

        empty = pc.equal(words, "").to_numpy(zero_copy_only=False)[order]
        first, final = np.zeros((2, len(order)), bool)
        first[by_text.offsets.to_numpy()[:-1]] = final[by_text.offsets.to_numpy()[1:] - 1] = True
        counts[empty] = 0
        begins = np.flatnonzero(empty & (first | ~np.append(False, empty[:-1])))
        stops = np.flatnonzero(empty & (final | ~np.append(empty[1:], False)))
        blanks = stops - begins + 1
        tokens = np.array(self.run_prefixes(int(blanks.max(initial=0)) + 1))
        ending = final[stops]
        counts[stops[ending]] = np.where(first[begins] & (blanks == 1), 0, tokens[blanks])[ending]  # an empty text has no tokens
        word = stops[~ending] + 1
        counts[word] += np.where(lone[word], tokens[blanks[~ending] + 1] - 1, tokens[blanks[~ending]])
        return by_text, counts

    def measure(self, texts: pa.Array, budget: float) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each text, and the characters of its longest prefix with at most ``budget`` tokens."""
        by_text, counts = self.count_words(texts)
        offsets, parts = by_text.offsets.to_numpy(), by_text.flatten()
        ends = np.append(0, np.cumsum(counts))
        totals = ends[offsets[1:]] - ends[offsets[:-1]]
        fits = pc.utf8_length(pc.fill_null(texts, "")).to_numpy().astype(np.int64)
        for i in np.flatnonzero(totals > budget).tolist():
            start = offsets[i]
            over = int(np.searchsorted(ends[start + 1:offsets[i + 1] + 1], ends[start] + budget, side="right"))
            words = parts.slice(start, over + 1).to_pylist()
            word, blanks = words.pop(), 1
            while words and not words[-1]:
                words.pop()
                blanks += 1
            # Blanks before the next word are tokens of their own while nothing follows them.
            tail = self.run_prefixes(blanks)[1:] + (self.word_prefixes(blanks, word) if word else [])
            room = budget - (ends[start + over] - ends[start])
            # The blank before the first word is not part of the text.
            fits[i] = len(" ".join(words)) + max((n for n, c in enumerate(tail, bool(words)) if c <= room), default=0)
        return totals, fits

    def count(self, text: str) -> int:
        return int(self.measure(pa.array([text]), math.inf)[0][0])

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens."""
        return int(self.measure(pa.array([text]), budget)[1][0])

    def prefix_counts(self, text: str) -> np.ndarray:
        """The exact token count of ``text[:n]`` for every n from 0 to its length."""
        counts, before = [0], 0
        for m in WORD.finditer(BLANK + text.replace(" ", BLANK) if text else ""):
            blanks, word, rest = m.groups("")
            run = len(blanks or rest)
            counts += [before + n for n in self.run_prefixes(run)[1 + (m.start() == 0):]]
            if word:
                counts += [before + n for n in self.word_prefixes(run, word)]
            before = counts[-1]
        return np.array(counts, dtype=np.int64)


def with_token_counts(docs: DataFrame, model: bytes, budget: int, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``fit_chars``, the length of the longest prefix within ``budget`` tokens.

    ``model`` is the content of a SentencePiece BPE model file. A null text counts as
    empty: no tokens, length 0. Other columns stay; one named like a new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        counter = PrefixCounter(shared.value)

        def each(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(column) for column in counter.measure(texts, budget)]

        return each

    return with_columns(docs, text_col, [T.StructField("n_tokens", T.LongType()),
                                         T.StructField("fit_chars", T.LongType())], compute)


def token_report(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Per document: bytes, exact tokens, whether it exceeds ``limit``, and where to cut it to fit."""
    counted = with_token_counts(docs.select("doc_id", "text"), model, limit)
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")
