"""A compact filter of hashed keys for tasks: it may let other keys through, but never stops one it holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each key gets about this many slots of one bit, up to 2**MOST_BITS slots (32 MB) in all.
SLOTS_PER_KEY, MOST_BITS = 16, 28
_SLICE_BITS = 20


def _pack(table: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _SLICE_BITS, np.uint8)
    bits[table["slot"].to_numpy()] = 1
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pa.table([table["slice"][:1], pa.array([packed], pa.binary())], ["slice", "bits"])


def slot_table(keys: DataFrame) -> np.ndarray:
    """The filter of a (materialised) table of distinct 64-bit hashes named ``key``, built slice by slice in tasks."""
    bits = min(MOST_BITS, max(_SLICE_BITS, (SLOTS_PER_KEY * keys.count()).bit_length()))
    slot = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    slots = keys.select(F.shiftright(slot, _SLICE_BITS).alias("slice"),
                        slot.bitwiseAND(F.lit((1 << _SLICE_BITS) - 1)).cast("int").alias("slot")).distinct()
    table = np.zeros((1 << bits - _SLICE_BITS, 1 << _SLICE_BITS - 3), np.uint8)
    for row in slots.groupBy("slice").applyInArrow(_pack, "slice long, bits binary").collect():
        table[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys (unsigned 64-bit) that the filter surely doesn't hold."""
    slot = keys & np.uint64(8 * len(table) - 1)
    return table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
