"""Arrow batches as tasks want them: small enough, or ending where a group ends."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsmith.llm.arrays import lengths_to_offsets, slice_by_weight, find_runs

# The arrays made from this much text stay within a core's cache.
MAX_BATCH_BYTES = 2**19


def slice_texts_by_bytes(
    text: pa.Array, limit: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Slices of whole texts that hold about ``limit`` bytes."""
    return slice_by_weight(pc.binary_length(text).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in ``column``."""
    for batch in batches:
        for portion in slice_texts_by_bytes(batch[column], limit):
            yield batch[portion]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys``, so that no group of rows spans two."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(find_runs(*numbers(batch, *keys))[0][-1])
        if last_group or (
            held and any(held[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_bytes(text: pa.Array) -> Iterator[bytes]:
    """Each text in UTF-8."""
    for portion in slice_texts_by_bytes(text):
        yield from text[portion].cast(pa.large_binary()).to_pylist()


def iter_strings(text: pa.Array) -> Iterator[str]:
    """Each text as a string; bytes that are not UTF-8 become U+FFFD."""
    return (raw.decode(errors="replace") for raw in iter_bytes(text))


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """A list column from the flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_lengths(column: pa.ListArray) -> np.ndarray:
    """The length of each list; a null list is empty."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """Each list of numbers as an array; a null list is empty."""
    values = column.flatten().to_numpy()
    offsets = lengths_to_offsets(list_lengths(column)).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
