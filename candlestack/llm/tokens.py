"""Token counts that follow edits without encoding whole texts again.

A byte-pair tokenizer first splits a text into pre-tokens and encodes each by
itself.  A document keeps a segment tree over its pre-tokens: every leaf
holds the characters and tokens of a run of them, every node the sums of its
children.  An edit finds its leaves by character offset, encodes them and a
little text around them again, and updates the sums above.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from candlestack.llm import text as T

#: How the vocabulary's tokenizer splits a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
#: A pre-token's end depends on up to two characters after it.
CONTEXT = 2
CACHED_PIECES = 1 << 18
#: Longer pre-tokens, as in writing without spaces, seldom recur and are not kept.
CACHED_CHARS = 64


class PieceCounts(dict):
    """Tokens per pre-token, encoded when first asked for; emptied when it gets large."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})

    def __missing__(self, piece: str) -> int:
        n = len(self._encoding.encode_ordinary(piece))
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = n
        return n


@functools.lru_cache(maxsize=2)
def _counts(ranks: bytes) -> PieceCounts:
    return PieceCounts(ranks)


_SPLIT = regex.compile(PATTERN)
#: Up to here the standard library's expressions find the same pre-tokens, several times as fast.
_NEAR = 0x250
_FAR = re.compile(f"[{chr(_NEAR)}-{chr(0x10FFFF)}]")


def _near_split() -> re.Pattern[str]:
    """``PATTERN`` with its classes of letters, numbers and white space spelled out up to ``_NEAR``."""
    letters, numbers, spaces = ("".join(re.escape(chr(i)) for i in range(_NEAR) if regex.match(kind, chr(i)))
                                for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


_NEAR_SPLIT = _near_split()


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of ``text`` in order."""
    return (_SPLIT if _FAR.search(text) else _NEAR_SPLIT).findall(text)


class Tree:
    """A segment tree as an array of (characters, tokens); node i has children 2i and 2i + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.size = len(nodes) // 2

    @classmethod
    def build(cls, text: str, counts: PieceCounts) -> Tree:
        pieces = pre_tokens(text)
        n = len(pieces)
        leaves = -(-n // LEAF)
        size = 1 << max(0, leaves - 1).bit_length()
        nodes = np.zeros((2 * size, 2), dtype=np.int32)
        if n:
            starts = np.arange(0, n, LEAF)
            nodes[size:size + leaves, 0] = np.add.reduceat(np.fromiter(map(len, pieces), np.int32, n), starts)
            nodes[size:size + leaves, 1] = np.add.reduceat(np.fromiter(map(counts.__getitem__, pieces), np.int32, n), starts)
        while size > 1:
            nodes[size // 2:size] = nodes[size:2 * size].reshape(-1, 2, 2).sum(axis=1)
            size //= 2
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def find(self, offset: int) -> tuple[int, int]:
        """The leaf that holds the character at ``offset``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            left = int(self.nodes[node, 0])
            if offset - start >= left and self.nodes[node + 1, 0]:
                start += left
                node += 1
        return node - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        change = np.array([chars, tokens], dtype=np.int32) - self.nodes[node]
        while node:
            self.nodes[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counts: PieceCounts) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; the edited text and the characters encoded again."""
        edited = text[:start] + new + text[end:]
        longer = len(new) - (end - start)
        leaf, low = self.find(max(0, start - CONTEXT))
        # Leaves after the edit start at known places; from the first one that is still a boundary nothing changes.
        after, border = leaf, low
        position, tokens = low, 0
        for match in _SPLIT.finditer(edited, low):
            if position - longer >= end and position >= start + len(new):
                while border < position - longer and after < self.size:
                    border += int(self.nodes[after + self.size, 0])
                    after += 1
                if border == position - longer and after > leaf:
                    break
            tokens += counts[match.group()]
            position = match.end()
        else:
            after = self.size
        for other in range(leaf + 1, after):
            if self.nodes[other + self.size].any():
                self.put(other, 0, 0)
        self.put(leaf, position - low, tokens)
        return edited, position - low


def cut(text: str, counts: PieceCounts, most: int) -> list[tuple[str, int]]:
    """``text`` in parts of at most ``most`` (four or more) tokens, each with the tokens it has by itself.

    Parts end between pre-tokens.  A pre-token of very many characters can be
    cut inside, so that writing without spaces is cut as well.
    """
    pieces, step = pre_tokens(text), most // 4  # a character has up to four bytes, a token at least one
    short = max(map(len, pieces), default=0) <= step
    if not short:
        pieces = [p[i:i + step] for p in pieces for i in range(0, len(p), step)]
    sums = list(accumulate(map(counts.__getitem__, pieces), initial=0))
    if short and sums[-1] <= most:
        return [(text, sums[-1])] if text else []
    parts, first = [], 0
    while first < len(pieces):
        last = bisect_right(sums, sums[first] + most) - 1
        while True:
            # Nothing follows the end of a part, so its last white space can split otherwise than inside the text.
            # Pieces of one long pre-token join again, so there the whole part is split anew.
            low = max(first, last - CONTEXT) if short else first
            n = sums[low] - sums[first] + sum(map(counts.__getitem__, pre_tokens("".join(pieces[low:last]))))
            if n <= most:
                break
            last -= 1
        parts.append(("".join(pieces[first:last]), n))
        first = last
    return parts


def default_vocabulary() -> str:
    """The rank file in the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _with(docs: DataFrame, **more: DataType) -> StructType:
    return StructType([*docs.schema.fields, *(StructField(name, kind) for name, kind in more.items())])


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tree``, the segment tree to keep for later edits.

    ``vocabulary`` is a rank file (one base64 token and its rank a line), read
    on the driver and sent to the tasks.  A null or empty text has no tokens.
    Columns named ``n_tokens`` or ``tree`` are replaced.
    """
    T.small_batches(docs.sparkSession)
    docs, ranks = docs.drop("n_tokens", "tree"), _ranks(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(ranks)
        for batch in batches:
            trees = [Tree.build(t or "", counts) for t in batch[text].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.tokens for t in trees], pa.int64()),
                 pa.array([t.nodes.ravel() for t in trees], pa.list_(pa.int32()))],
                names=[*batch.schema.names, "n_tokens", "tree"])
    return docs.mapInArrow(run, _with(docs, n_tokens=LongType(), tree=ArrayType(IntegerType())))


def recount(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Token counts after one edit per document, from its kept tree.

    ``docs`` has ``tree`` and the edit: the characters from ``edit_start`` up to
    ``edit_end`` become ``edit_text``.  A null anywhere there means no edit,
    and places beyond the text count as its end.  Adds ``edited_tokens`` and
    ``encoded_chars``, the characters encoded again, and replaces ``text`` and
    ``tree`` by those after the edit.
    """
    T.small_batches(docs.sparkSession)
    ranks = _ranks(vocabulary)
    edit = ["edit_start", "edit_end", "edit_text"]
    rest = [c for c in docs.columns if c not in (text, "tree", "edited_tokens", "encoded_chars", *edit)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(ranks)
        for batch in batches:
            out, bounds = [], batch["tree"].offsets.to_numpy()
            nodes = batch["tree"].values.to_numpy()
            for i, (whole, start, end, new) in enumerate(zip(*(batch[c].to_pylist() for c in (text, *edit)))):
                tree, encoded = Tree(nodes[bounds[i]:bounds[i + 1]].reshape(-1, 2).copy()), 0
                if None not in (start, end, new):
                    whole = whole or ""
                    start = min(max(start, 0), len(whole))
                    whole, encoded = tree.edit(whole, start, min(max(end, start), len(whole)), new, counts)
                out.append((whole, tree.nodes.ravel(), tree.tokens, encoded))
            columns = zip(*out) if out else ([], [], [], [])
            kinds = (pa.string(), pa.list_(pa.int32()), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in rest), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                names=[*rest, text, "tree", "edited_tokens", "encoded_chars"])
    return docs.mapInArrow(run, _with(docs.select(*rest, text, "tree"), edited_tokens=LongType(), encoded_chars=LongType()))


def sequences(docs: DataFrame, vocabulary: str, most: int, text: str = "text") -> DataFrame:
    """One row per part of at most ``most`` tokens: ``doc_id, part, start, length, text``.

    Parts count from 0, ``start`` and ``length`` are in tokens, and the parts of
    a document joined in order are its text.  A null or empty text gives one
    row of length 0.
    """
    T.small_batches(docs.sparkSession)
    ranks = _ranks(vocabulary)
    plain = docs.select("doc_id", docs[text].alias("text"))
    schema = StructType([plain.schema["doc_id"], *(StructField(c, LongType()) for c in ("part", "start", "length")),
                         StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(ranks)
        for batch in batches:
            rows, out = [], []
            for row, whole in enumerate(batch["text"].to_pylist()):
                start = 0
                for part, (some, n) in enumerate(cut(whole or "", counts, most) or [(whole, 0)]):
                    rows.append(row)
                    out.append((part, start, n, some))
                    start += n
            columns = zip(*out) if out else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                names=schema.names)
    return plain.mapInArrow(run, schema)
