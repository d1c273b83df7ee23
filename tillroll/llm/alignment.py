"""Aligning two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizations of a text are lists of token ends in bytes. Places where both have an end
cut the text into groups, the smallest stretches that both cover with whole tokens. The two
lists are merged in pieces of equal work: a binary search along a diagonal of the merge tells
how many ends of each list come before it, so pieces are independent and bounded however long a
text is. A group that crosses pieces is stitched by continuing its number.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import small
from tillroll.session import scratch_path

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Split pattern of the byte-level vocabulary.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends of both lists that one piece merges.
PIECE_ENDS = 1 << 16
#: Characters of text encoded before their alignment is worked out.
RUN_CHARACTERS = 1 << 20

_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Side(NamedTuple):
    """One tokenizer: how it encodes texts, and the bytes of every token (None where it has none)."""

    encode: object
    tokens: list[bytes | None]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: visible ones as they are, others from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_side(content: bytes) -> Side:
    """The byte-level tokenizer of a vocabulary file; a space goes before each text."""
    import tiktoken

    described = json.loads(content)
    special = {t["content"] for t in described["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in described["model"]["vocab"].items()
             if token not in special}
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    encoding = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens)


def piece_side(content: bytes) -> Side:
    """The piece tokenizer of a model file, which puts a space before each text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens: list[bytes | None] = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            tokens.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            tokens.append(None)
        else:
            tokens.append(piece.replace("▁", " ").encode())
    return Side(lambda texts: model.encode(texts, num_threads=1), tokens)


def _ids(encoded: list[int], side: Side, whole: bytes) -> bool:
    """Whether the tokens' bytes, joined, are the text."""
    try:
        return b"".join([side.tokens[i] for i in encoded]) == whole
    except TypeError:
        return False


def diagonal_splits(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """How many of ``a`` come first among each multiple of ``size`` merged ends; equal ends take ``a`` first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        other = np.clip(diagonal - middle - 1, 0, max(len(b) - 1, 0))
        take_more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[other])
        low = np.where(take_more, middle + 1, low)
        high = np.where(open_ & ~take_more, middle, high)
    return low


def groups(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every token, for two rising lists of token ends with the same last end.

    A piece numbers its groups from 0 by the ends that both lists have in it. An end whose partner is
    the next piece's first one belongs to that piece's count, so numbers run on without a gap.
    """
    group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    if not len(a):
        return group_a, group_b
    splits = diagonal_splits(a, b, size)
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    before = 0
    for i in range(len(splits) - 1):
        a0, a1, b0, b1 = splits[i], splits[i + 1], diagonal[i] - splits[i], diagonal[i + 1] - splits[i + 1]
        ends_a, ends_b = a[a0:a1], b[b0:b1]
        # The one end of a that the piece before took while its equal in b fell to this piece.
        carried = a[a0 - 1:a0] if a0 and b0 < b1 and a[a0 - 1] == b[b0] else a[:0]
        common = np.intersect1d(np.append(carried, ends_a), ends_b, assume_unique=True)
        group_a[a0:a1] = before + np.searchsorted(common, ends_a)
        group_b[b0:b1] = before + np.searchsorted(common, ends_b)
        before += len(common)
    return group_a, group_b


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id once a group, with how often it stands there: (group, id, times)."""
    keys, times = np.unique(group << 20 | ids, return_counts=True)
    return keys >> 20, keys & ((1 << 20) - 1), times


def _pairs(group_a, a, group_b, b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of ids within a group, each once, with its number of links: (group, pair, links)."""
    (ga, ia, ta), (gb, ib, tb) = _distinct(group_a, a), _distinct(group_b, b)
    start, end = np.searchsorted(gb, ga), np.searchsorted(gb, ga, side="right")
    width = end - start
    left = np.repeat(np.arange(len(ga)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(start, width)
    return ga[left], ia[left] << 20 | ib[right], ta[left] * tb[right]


def _written(group_a, a, group_b, b, names: list[str]) -> list[str]:
    """The ids as text with what follows each: a comma, or a bar or semicolon at the end of a side."""
    group, ids = np.append(group_a, group_b), np.append(a, b)
    side = np.repeat(np.array([0, 1]), [len(a), len(b)])
    order = np.lexsort((side, group))
    part = (group * 2 + side)[order]
    follows = np.where(np.append(part[1:] == part[:-1], False), 0, 1 + side[order])
    return [names[i] for i in (ids[order] * 3 + follows).tolist()]


def _names(*sides: Side) -> list[str]:
    """Every id as text, followed by each of the three signs."""
    return [f"{i}{sign}" for i in range(max(len(s.tokens) for s in sides)) for sign in ",|;"]


class _Run(NamedTuple):
    """The aligned texts of a run, as columns."""

    numbers: list[np.ndarray]
    digests: list[str]
    pairs: pa.Array
    links: pa.Array


def _align(texts: list[str | None], first: Side, second: Side, names: list[str]) -> _Run:
    """Tokens, groups and links of each text."""
    count = len(texts)
    encoded = [side.encode([t or "" for t in texts]) for side in (first, second)]
    wholes = [(" " + t).encode() if t else b"" for t in texts]
    for row, whole in enumerate(wholes):
        if not whole or not all(_ids(e[row], side, whole) for e, side in zip(encoded, (first, second))):
            encoded[0][row], encoded[1][row] = [], []
    starts, ids, group = [], [], []
    for side, lists in zip((first, second), encoded):
        length = np.array([len(t or b"") for t in side.tokens], np.int64)
        ids.append(np.concatenate([np.array(x, np.int64) for x in lists]))
        starts.append(np.append(0, np.cumsum([len(x) for x in lists])))
        group.append(np.cumsum(length[ids[-1]]))
    group = groups(*group)
    # A text starts a group, as every text ends in both lists at once.
    edges = np.append(group[0], group[0][-1] + 1 if len(group[0]) else 0)[starts[0]]
    in_group, pair, links = _pairs(group[0], ids[0], group[1], ids[1])
    text = np.searchsorted(edges, in_group, side="right") - 1
    order = np.lexsort((pair, text))
    text, pair, links = text[order], pair[order], links[order]
    new = np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[:len(text)]
    at = np.flatnonzero(new)
    links = np.add.reduceat(links, at) if len(at) else links
    text, pair = text[at], pair[at]
    bounds = np.searchsorted(text, np.arange(count + 1)).astype(np.int32)
    written = _written(group[0], ids[0], group[1], ids[1], names)
    places = starts[0] + starts[1]
    digests = ["" if a == b else hashlib.sha256("".join(written[a:b])[:-1].encode()).hexdigest()
               for a, b in zip(places[:-1].tolist(), places[1:].tolist())]
    totals = np.append(0, np.cumsum(links))
    numbers = [np.diff(starts[0]), np.diff(starts[1]), np.diff(edges), np.diff(totals[bounds])]
    return _Run(numbers, digests, pa.ListArray.from_arrays(bounds, pa.array(pair)),
                pa.ListArray.from_arrays(bounds, pa.array(links.astype(np.int32))))


def _runs(texts: list[str | None]) -> Iterator[slice]:
    """Rows of about RUN_CHARACTERS together; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > RUN_CHARACTERS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def _aligned(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_side(files.value[0]), piece_side(files.value[1])
        names = _names(first, second)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _runs(texts):
                found = _align(texts[part], first, second, names)
                rows = [batch["doc_id"][part], *map(pa.array, found.numbers), pa.array(found.digests, pa.string())]
                yield pa.record_batch([*rows, found.pairs, found.links],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])
    return run


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both vocabulary files of a folder, by default the one that TOKENIZER_DIR names."""
    def content(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()
    return content(BYTE_FILE), content(PIECE_FILE)


def align(documents: DataFrame, vocabularies: tuple[bytes, bytes]) -> DataFrame:
    """Tokens, groups and links of each document, with its id ``pairs`` and their number of ``links``.

    A pair is written as one number: the first tokenizer's id times 2**20 plus the second one's. Null
    and empty texts, and texts that either tokenizer doesn't give back byte for byte, have no tokens.
    Repeated rows stay as they are; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabularies)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_aligned(shared), f"{_COLUMNS}, pairs array<long>, links array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each ``pair``, and whether no other pair of its first id has more (``best``)."""
    found = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
             .withColumn("first", F.shiftright("pair", 20)))
    most = found.groupBy("first").agg(F.max("documents").alias("most"))
    return found.join(most, "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def alignment_report(documents: DataFrame, vocabularies: tuple[bytes, bytes] | None = None) -> DataFrame:
    """Per document, how its tokens align and how common its links are in the whole table.

    ``n_best`` counts links whose pair is the commonest one of its first id, ties included, and
    ``count_sum`` adds up the documents of each link's pair. The alignment is worked out once and
    written to the shared folder, because counting pairs and looking the counts up both read it.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "alignment")
    (align(documents, vocabularies or read_vocabularies()).withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{folder}/documents"))
    aligned = spark.read.parquet(f"{folder}/documents")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = small(spark.read.parquet(f"{folder}/pairs"))
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", "x.pairs", "x.links")
    sums = (linked.join(counts, F.col("pairs") == F.col("pair")).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("links") * F.col("documents")).alias("count_sum")))
    return (aligned.drop("pairs", "links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in each of the ``documents``."""
    return alignment_report(spark.read.parquet(f"{folder}/documents.parquet"))
