"""Token counts that follow edits without encoding whole documents again.

A document is cut into pieces at places where a token always starts: before a
space or line break that follows something else. A segment tree keeps the characters and tokens of each
piece and of each pair of subtrees. An edit finds its pieces by walking down the tree,
with the piece before if it touches a piece's start, encodes only those again, and
updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARACTERS = 512
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SAFE = re.compile(r"(?<=\S)(?=[ \n])")
_TREE = "array<int>"


@cache
def _encoding(lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def counter(lines: bytes) -> Callable[[str], int]:
    """Counts the tokens of a text, for a vocabulary given as the lines of its ranks file."""
    encode = _encoding(lines).encode_ordinary
    return lambda text: len(encode(text))


def pieces(text: str) -> list[str]:
    """The text in pieces of at least PIECE_CHARACTERS, each ending at the next safe place."""
    out, start = [], 0
    while start < len(text):
        safe = _SAFE.search(text, start + PIECE_CHARACTERS)
        end = safe.start() if safe else len(text)
        out.append(text[start:end])
        start = end
    return out


class Tree:
    """Characters and tokens of pieces, summed in a binary tree with the root at 1."""

    def __init__(self, characters: list[int], tokens: list[int]) -> None:
        self.characters, self.tokens = characters, tokens
        self.leaves = len(characters) // 2

    @classmethod
    def over(cls, texts: list[str], count: Callable[[str], int]) -> Tree:
        leaves = 1 << max(0, len(texts) - 1).bit_length()
        rest = [0] * (leaves - len(texts))
        tree = cls([0] * leaves + [len(t) for t in texts] + rest, [0] * leaves + [count(t) for t in texts] + rest)
        for node in range(leaves - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        self.characters[node] = self.characters[2 * node] + self.characters[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def set(self, leaf: int, characters: int, tokens: int) -> None:
        node = leaf + self.leaves
        self.characters[node], self.tokens[node] = characters, tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character (the last one, for the text's end), and where it starts."""
        node, start = 1, 0
        position = min(position, max(0, self.characters[1] - 1))
        while node < self.leaves:
            node *= 2
            if position >= start + self.characters[node]:
                start += self.characters[node]
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, at: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``removed`` characters at ``at``; returns the new text and how much of it was encoded."""
        at = max(0, min(at, len(text)))
        removed = max(0, min(removed, len(text) - at))
        first, start = self.find(max(0, at - 1))
        last, last_start = self.find(at + removed)
        end = last_start + self.characters[last + self.leaves]
        text = text[:at] + inserted + text[at + removed:]
        end += len(inserted) - removed
        self.set(first, end - start, count(text[start:end]))
        for leaf in range(first + 1, last + 1):
            self.set(leaf, 0, 0)
        return text, end - start


def _plant(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks.value)
        for batch in batches:
            trees = [Tree.over(pieces(t or ""), count) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["text"], batch["edits"],
                                   pa.array([t.characters for t in trees], pa.list_(pa.int32())),
                                   pa.array([t.tokens for t in trees], pa.list_(pa.int32()))],
                                  ["doc_id", "text", "edits", "tree_characters", "tree_tokens"])
    return run


def _follow(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks.value)
        for batch in batches:
            before, after, encoded, length = [], [], [], []
            for row in batch.to_pylist():
                tree, text, read = Tree(row["tree_characters"], row["tree_tokens"]), row["text"] or "", 0
                before.append(tree.tokens[1])
                for e in row["edits"] or []:
                    text, again = tree.edit(text, e["at"] or 0, e["removed"] or 0, e["inserted"] or "", count)
                    read += again
                after.append(tree.tokens[1])
                encoded.append(read)
                length.append(len(text))
            yield pa.record_batch([batch["doc_id"], *[pa.array(x, pa.int64()) for x in (before, after, encoded, length)]],
                                  ["doc_id", "n_tokens_before", "n_tokens", "n_encoded_again", "n_chars"])
    return run


_EDITS = "array<struct<at:int,removed:int,inserted:string>>"


def read_ranks(folder: str | None = None) -> bytes:
    """The lines of the ranks file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def count_trees(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``text`` and ``edits`` of each document with its segment tree as two arrays.

    Piece sums start in the middle of an array, and the whole document's sum stands at place 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("edits").cast(_EDITS).alias("edits"))
    return rows.mapInArrow(_plant(shared), f"doc_id long, text string, edits {_EDITS}, "
                                           f"tree_characters {_TREE}, tree_tokens {_TREE}")


def follow_edits(trees: DataFrame, ranks: bytes) -> DataFrame:
    """Token counts of each document before and after its ``edits``, made one after another.

    An edit replaces ``removed`` characters from ``at`` (from 0, in the text as it is by then) with
    ``inserted``; places beyond the text mean its end. Null counts as none or as empty. Also
    returned: characters encoded again, and characters of the edited text.
    Repeated rows stay as they are.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)
    return trees.mapInArrow(_follow(shared), "doc_id long, n_tokens_before long, n_tokens long, "
                                             "n_encoded_again long, n_chars long")


def recount(documents: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Count the tokens of ``documents`` (doc_id, text, edits), then follow the edits."""
    ranks = ranks or read_ranks()
    return follow_edits(count_trees(documents, ranks), ranks)
