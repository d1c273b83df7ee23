"""Weighted acyclic automata: counted word sequences that share beginnings and equal endings.

An automaton reads a sequence one label an arc, from a single start; the weight of the last arc
is the sequence's count (0 if only longer ones are counted). Automata are built from sorted
sequences, and states with equal arcs are kept once. The union of several adds their weights.
Everything is held in flat arrays, so an automaton travels as one row of a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Columns of a table that holds one automaton a row.
SCHEMA = "labels array<string>, arrays array<binary>"
COLUMNS = ["labels", "arrays"]
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """Arcs that read the label at one place of a sequence: each state's first arc, and the arcs."""

    first: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray


class Automaton(NamedTuple):
    """Labels in byte order and one level for each place; the start is the first level's only state."""

    labels: pa.Array
    levels: list[Level]


def _keys(codes: np.ndarray) -> list[np.ndarray]:
    """The rows as numbers in the same order: as few for each row as hold all its places."""
    keys, room = [], 0
    for place in codes.T:
        base = int(place.max(initial=-1)) + 2
        if keys and room * base < 1 << 63:
            keys[-1] = keys[-1] * base + (place + 1)
            room *= base
        else:
            keys.append(place.astype(np.int64) + 1)
            room = base
    return keys


def sorted_sums(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in order, with the sum of their counts."""
    keys = _keys(codes)
    # Equal rows may come in any order, which allows the fastest sort.
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.ones(len(order), dtype=bool)
    new[1:] = False
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    at = np.flatnonzero(new)
    return codes[order[at]], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def firsts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value, in order, comes first, and for every value the number of its distinct one.

    ``np.unique`` finds first places with a sort that keeps equal values in order, which is far slower.
    """
    distinct, number = np.unique(values, return_inverse=True)
    first = np.empty(len(distinct), np.int64)
    # What is written last to a place stays, so the values go in backwards.
    first[number[::-1]] = np.arange(len(values))[::-1]
    return first, number


def _share(first: np.ndarray, arcs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """For every state the number of the one kept for it, and the states kept."""
    size = np.diff(first)
    sign = np.zeros(len(arcs[0]), np.uint64)
    for values in arcs:
        sign = (sign ^ values.astype(np.uint64)) * _ODD
        sign ^= sign >> np.uint64(29)
    sums = np.append(np.uint64(0), np.cumsum(sign))
    like, number = firsts((sums[first[1:]] - sums[first[:-1]]) * _ODD + size.astype(np.uint64))
    # Equal signs nearly always mean equal arcs; a state whose arcs differ is kept by itself.
    model = like[number]
    same = size == size[model]
    at = np.repeat(np.flatnonzero(same), size[same])
    step = np.arange(len(at)) - np.repeat(np.cumsum(size[same]) - size[same], size[same])
    unequal = np.any([v[first[at] + step] != v[first[model[at]] + step] for v in arcs], axis=0)
    same[at[unequal]] = False
    model = np.where(same, model, np.arange(len(size)))
    kept = np.zeros(len(size), bool)
    kept[model] = True
    return (np.cumsum(kept) - 1)[model], np.flatnonzero(kept)


def renumber(labels: pa.Array, codes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Only the labels that the sequences use, and the sequences with their new numbers."""
    number = np.zeros(len(labels) + 1, np.int64)
    number[codes] = 1
    used = np.flatnonzero(number[:-1])
    number[used] = np.arange(len(used))
    number[-1] = -1
    return labels.take(pa.array(used)), number[codes]


def build(labels: pa.Array, codes: np.ndarray, counts: np.ndarray) -> Automaton:
    """The automaton of sequences (rows of label numbers, -1 after their end) and their counts.

    The sequences must be distinct and in order, and ``labels`` in byte order.
    """
    depth = codes.shape[1]
    length = (codes >= 0).sum(axis=1)
    new = np.zeros(len(codes), dtype=bool)
    arc, starts = [], []
    for place in range(depth):
        new[1:] |= codes[1:, place] != codes[:-1, place]
        new[:1] = True
        begins = new & (length > place)
        arc.append(np.cumsum(begins) - 1)
        starts.append(np.flatnonzero(begins))
    levels: list[Level] = []
    # From the last place back, so that the targets of a level's arcs are known.
    children = np.zeros(len(starts[-1]), np.int64)
    for place in reversed(range(depth)):
        rows = starts[place]
        parent = arc[place - 1][rows] if place else np.zeros(len(rows), np.int64)
        states = len(starts[place - 1]) if place else 1
        label = codes[rows, place]
        weight = np.where(length[rows] == place + 1, counts[rows], 0)
        first = np.searchsorted(parent, np.arange(states + 1))
        number, kept = _share(first, (label, weight, children))
        size = np.diff(first)[kept]
        arcs = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[kept], size)
        levels.append(Level(np.append(0, np.cumsum(size)), label[arcs], weight[arcs], children[arcs]))
        children = number
    return Automaton(labels, levels[::-1])


def sequences(automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """All counted sequences as rows of label numbers, with their counts."""
    state, path = np.zeros(1, np.int64), np.full((1, len(automaton.levels)), -1, np.int64)
    codes, counts = [], []
    for place, level in enumerate(automaton.levels):
        size = level.first[state + 1] - level.first[state]
        arcs = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(level.first[state], size)
        path = np.repeat(path, size, axis=0)
        path[:, place] = level.label[arcs]
        counted = level.weight[arcs] > 0
        codes.append(path[counted])
        counts.append(level.weight[arcs][counted])
        state = level.target[arcs]
    return np.concatenate(codes), np.concatenate(counts)


def union(automata: Iterable[Automaton], least: int = 1) -> Automaton:
    """One automaton with the counts of all added up.

    Only sequences counted at least ``least`` times in all stay, with the labels they use; those of one
    label all stay. The automata are read one at a time.
    """
    labels, codes, counts = [], [], []
    for automaton in automata:
        own, count = sequences(automaton)
        labels.append(automaton.labels)
        codes.append(own.astype(np.int32))
        counts.append(count)
    merged = pa.concat_arrays(labels).dictionary_encode()
    order = pc.sort_indices(merged.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    number, start = place[merged.indices.to_numpy()], 0
    for i, own in enumerate(codes):
        codes[i] = np.append(number[start:start + len(labels[i])], np.int32(-1))[own]
        start += len(labels[i])
    codes, counts = np.concatenate(codes), np.concatenate(counts)
    codes, counts = sorted_sums(codes, counts)
    kept = (counts >= least) | (codes[:, 1] < 0)
    return build(*renumber(merged.dictionary.take(pa.array(order)), codes[kept]), counts[kept])


def weights(automaton: Automaton, columns: list[pa.Array]) -> np.ndarray:
    """Counts of sequences given as one column of labels for each place; a null label ends a sequence."""
    found = np.zeros(len(columns[0]), np.int64)
    state, live = np.zeros(len(found), np.int64), np.ones(len(found), bool)
    for level, column in zip(automaton.levels, columns):
        live &= column.is_valid().to_numpy(zero_copy_only=False)
        number = pc.fill_null(pc.index_in(column, value_set=automaton.labels), -1).to_numpy().astype(np.int64)
        keys = np.repeat(np.arange(len(level.first) - 1), np.diff(level.first)) << 32 | level.label
        wanted = np.where(number < 0, -1, state << 32 | number)
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        hit = live & (keys[at] == wanted) if len(keys) else live & False
        found[live] = 0
        live = hit
        found[live] = level.weight[at[live]]
        state = np.where(live, level.target[at] if len(keys) else 0, 0)
    return found


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs, after that number of bytes."""
    width = next(w for w in (1, 2, 4, 8) if int(values.max(initial=0)) < 1 << 8 * w)
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)


def to_columns(automata: list[Automaton]) -> list[pa.Array]:
    """The columns named by COLUMNS, one automaton a row."""
    ends = np.append(0, np.cumsum([len(a.labels) for a in automata])).astype(np.int32)
    packed = [[_pack(x) for level in a.levels for x in (np.diff(level.first), *level[1:])] for a in automata]
    return [pa.ListArray.from_arrays(ends, pa.concat_arrays([a.labels for a in automata])),
            pa.array(packed, pa.list_(pa.binary()))]


def from_row(table: pa.Table | pa.RecordBatch, row: int) -> Automaton:
    """The automaton in one row of a table with the columns of COLUMNS."""
    arrays = [_unpack(x) for x in table["arrays"][row].as_py()]
    levels = [Level(np.append(0, np.cumsum(arrays[i])), *arrays[i + 1:i + 4]) for i in range(0, len(arrays), 4)]
    return Automaton(pc.cast(table["labels"][row].values, pa.string()), levels)
