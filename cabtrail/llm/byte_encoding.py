"""Byte-level BPE: texts to token ids and back, equal to replaying every merge.

Bytes are mapped to Latin-1 characters, so that one string automaton finds every token in
a piece of text. The encoder takes the longest match, keeps it if it is compatible with
the token before, and steps back otherwise (:meth:`cabtrail.llm.bpe.MergeTable.encode`).
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cabtrail.llm.batches import with_columns
from cabtrail.llm.bpe import MergeTable

#: Splits a text before encoding: contractions, then letters, digits or symbols with a
#: blank before them, then white space. Part of the vocabulary's definition.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space next to a blank, or a blank at an end: only there can a match hold more than one blank.
WIDE_SPACE = r"^ | $|[\t-\r\x1c-\x1f\x{85}\p{Z}] | [\t-\r\x1c-\x1f\x{85}\p{Z}]"
#: Bytes of text whose distinct words are held at a time. More would save little time and need more memory.
SLICE_BYTES = 4_000_000
#: Matches of the split pattern that are encoded side by side.
SIDE_BY_SIDE = 50_000
#: Bytes of a match beyond which it is encoded alone, so that the others need not wait for it.
LONG_MATCH = 64
#: The encoder remembers 2 to this power pairs of tokens.
BORDER_BITS = 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, whose lines are a base64 token and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Numbers(dict):
    """Numbers its keys from 0 as they are first asked for."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def joined(lists: pa.ListArray, ends: np.ndarray | pa.Array) -> pa.ListArray:
    """Neighbouring lists as one: those from each of ``ends`` up to the next."""
    return pa.ListArray.from_arrays(lists.offsets.take(pa.array(ends)).cast(pa.int32()), lists.flatten())


class ByteEncoder:
    """Encodes many texts at once: each distinct match of the split pattern once, many matches side by side."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        ranks = read_ranks(rank_file)
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.table = MergeTable(self.ids)
        self.split, self.plain = regex.compile(split), split == SPLIT
        self.sizes = np.zeros(max(ranks.values(), default=-1) + 2, np.int32)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self._build_trie(ranks)
        self.borders = np.full(1 << BORDER_BITS, -1, np.int64)  # a pair of tokens, doubled, plus 1 if they are compatible

    def _build_trie(self, ranks: dict[bytes, int]) -> None:
        """``step``: the node after a node and a byte, 0 if none. ``longest``: the longest token that
        starts a node's text. ``shorter``: the next shorter token that starts a token."""
        inner = {b"", *(token[:size] for token in ranks for size in range(1, len(token)))}
        nodes = {text: node for node, text in enumerate([*sorted(inner), *(ranks.keys() - inner)])}
        self.step = np.zeros((len(inner), 256), np.int32)
        self.shorter = np.full(len(self.sizes), -1, np.int32)
        longest = [-1] * len(nodes)
        parents, ends = [], []
        for text, node in nodes.items():  # a text comes after those that start it
            if text:
                parent = nodes[text[:-1]]
                parents.append(parent)
                ends.append(text[-1])
                longest[node] = longest[parent]
                if text in ranks:
                    self.shorter[ranks[text]], longest[node] = longest[parent], ranks[text]
        self.step[parents, ends] = np.arange(1, len(nodes))
        self.longest = np.array(longest, np.int32)

    def _longest_matches(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token from each byte on that stays before the byte's end; -1 if none."""
        found = np.full(len(data) + 1, -1, np.int32)
        at, node, depth = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        while len(at):
            node = self.step[node, data[at + depth]]
            found[at[node > 0]] = self.longest[node[node > 0]]
            depth += 1
            on = np.flatnonzero((node > 0) & (node < len(self.step)) & (at + depth < ends[at]))
            at, node = at[on], node[on]
        return found

    def _compatible(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token may follow the one before it (-1 at the start of a match)."""
        pair = (before + 1).astype(np.int64) * len(self.sizes) + token
        slot = (pair * 0x9E3779B1 >> 32) & (len(self.borders) - 1)
        known = self.borders[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            pairs, where = np.unique(pair[new], return_inverse=True)
            tokens, table = self.tokens, self.table
            fits = [table.no_merge_across(tokens[first - 1], tokens[second]) if first else table.reachable(tokens[second])
                    for first, second in zip(*(part.tolist() for part in np.divmod(pairs, len(self.sizes))))]
            known[new] = pair[new] * 2 + np.array(fits)[where]
            self.borders[slot[new]] = known[new]
        return known & 1 == 1

    def _matches(self, pieces: list[bytes]) -> pa.ListArray:
        """The ids of each piece.

        Every piece takes its own way as in :meth:`cabtrail.llm.bpe.MergeTable.encode`, all one step at a time.
        """
        data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)  # one place more than bytes for each piece
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        longest = self._longest_matches(data, np.repeat(ends, sizes + 1))
        out = np.full(len(data), -1, np.int32)  # each token at its first byte
        last = np.full(len(data), -1, np.int32)  # the token that ends before each place
        dead = np.zeros(len(data), bool)
        piece = np.flatnonzero(sizes <= LONG_MATCH)
        at, token = starts[piece], longest[starts[piece]]
        while len(piece):
            ahead = at + self.sizes[token]
            fits = (token >= 0) & ~dead[ahead]
            fits[fits] = self._compatible(last[at[fits]], token[fits])
            out[at[fits]] = last[ahead[fits]] = token[fits]
            at = np.where(fits, ahead, at)
            token = np.where(fits, longest[at], self.shorter[token])
            back = np.flatnonzero((token < 0) & (at < ends[piece]))
            while len(back):  # nothing fits here: take the token before away and try a shorter one
                here = at[back]
                dead[here] = True
                if (last[here] < 0).any():
                    raise ValueError("a character of the text is not in the vocabulary")
                token[back] = self.shorter[last[here]]
                at[back] = here = here - self.sizes[last[here]]
                out[here] = -1
                back = back[token[back] < 0]
            on = np.flatnonzero(at < ends[piece])
            piece, at, token = piece[on], at[on], token[on]
        for i in np.flatnonzero(sizes > LONG_MATCH).tolist():
            tokens = self.table.encode(pieces[i].decode("latin-1"))
            out[starts[i]:starts[i] + len(tokens)] = [self.ids[t] for t in tokens]
        taken = np.cumsum(out >= 0)
        return pa.ListArray.from_arrays(pa.array(np.append(0, taken[ends]), pa.int32()), pa.array(out[out >= 0]))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none.

        A single blank between two words always starts a new match of the usual split pattern, so
        each distinct word is split once. Texts with wider white space are split as a whole, and so
        are all texts under another pattern.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, WIDE_SPACE if self.plain else "")
        by_text = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = by_text.flatten().dictionary_encode()
        firsts = by_text.offsets[:-1]  # these have no blank before them
        starts = pc.if_else(whole, texts, by_text.flatten().take(firsts)).to_pylist()
        order = words.indices.to_numpy().copy()
        order[firsts.to_numpy()] = len(words.dictionary) + np.arange(len(texts))

        numbers, split, plain = Numbers(), self.split.findall, self.plain
        parts = [[" " + word] if plain and word.isalpha() else split(" " + word) for word in words.dictionary.to_pylist()]
        parts += map(split, starts)
        ends = np.cumsum([0, *map(len, parts)])
        pieces = pa.array([numbers[piece] for part in parts for piece in part], pa.int32())
        distinct = [piece.encode("utf-8") for piece in numbers]
        ids = pa.concat_arrays([self._matches(distinct[i:i + SIDE_BY_SIDE]) for i in range(0, len(distinct) or 1, SIDE_BY_SIDE)])
        return joined(joined(ids.take(pieces), ends).take(pa.array(order)), by_text.offsets)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self.encode_all(pa.array([text])).flatten().to_numpy()


@functools.lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> np.ndarray:
    """The bytes of every id, which is all that decoding needs."""
    ranks = read_ranks(rank_file)
    tokens = np.full(max(ranks.values(), default=-1) + 1, b"", dtype=object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def with_token_ids(docs: DataFrame, rank_file: bytes, text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, without special tokens.

    ``rank_file`` is the content of a rank file (see :func:`read_ranks`). A null text
    counts as empty and has no ids. Other columns stay; an older ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def compute():
        encoder = ByteEncoder(shared.value, split)  # one a task: a worker that goes on to other work frees it

        def each(texts: pa.Array) -> list[pa.Array]:
            return [encoder.encode_all(texts)]

        return each

    return with_columns(docs, text_col, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], compute, SLICE_BYTES)


def with_decoded_bytes(encoded: DataFrame, rank_file: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Replace ``ids_col`` with ``decoded``, the bytes its ids stand for. Null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    kept = [f for f in encoded.schema.fields if f.name not in (ids_col, "decoded")]

    def run(batches):
        tokens = token_bytes(shared.value)
        for batch in batches:
            rows = batch.column(ids_col)
            texts = [row.values.to_numpy(zero_copy_only=False) if row.is_valid else None for row in rows]
            decoded = [None if ids is None else b"".join(tokens[ids]) for ids in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(decoded, pa.binary())],
                names=[*(f.name for f in kept), "decoded"])

    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))


def encoding_round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: its token count and digests of its ids and of the bytes they decode to.

    Ids are digested where they are made, so that they never leave their task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def compute():
        encoder, tokens = ByteEncoder(shared.value), token_bytes(shared.value)
        names = np.array([str(i) for i in range(len(tokens))], dtype=object)

        def each(texts: pa.Array) -> list[pa.Array]:
            counts, of_ids, of_bytes = [], [], []
            encoded = encoder.encode_all(texts)
            for ids in np.split(encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:-1]):
                counts.append(len(ids))
                of_ids.append(sha256(" ".join(names[ids]).encode()).hexdigest())
                of_bytes.append(sha256(b"".join(tokens[ids])).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_bytes)]

        return each

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return with_columns(docs.select("doc_id", "text"), "text", fields, compute, SLICE_BYTES).drop("text")
