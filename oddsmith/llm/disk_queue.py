"""Queues of fixed-size records that spill to disk when a task exceeds its memory budget."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Buffer, Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

# Approximate Python object overhead, in bytes, for each buffer in a page.
_PIECE_OVERHEAD = 256


@dataclass(eq=False, slots=True)
class Page:
    """A block of bytes, held in memory while ``pieces`` is non-empty and in a spill file otherwise."""

    pieces: list[Buffer]
    size: int
    file: str = ""
    offset: int = 0


class SpillManager:
    """Buffers pages up to ``memory_bytes``, then spills them all to one new file under ``folder``.

    Each file is written once, sequentially, and deleted after its last page is read back, which
    works on any shared file system. Callers process ``chunk_rows`` records at a time.
    """

    def __init__(self, folder: str, memory_bytes: int):
        self._folder = folder
        self._memory_bytes = memory_bytes
        self.chunk_rows = max(memory_bytes // 2**11, 16)
        self.files_written = 0
        self._resident: dict[Page, None] = {}
        self._resident_bytes = 0
        self._unread: Counter[str] = Counter()
        self._system: fs.FileSystem | None = None

    def keep(self, data: Buffer, page: Page | None = None) -> Page:
        """Store ``data`` without copying, in a new page or appended to an in-memory ``page``."""
        page = page or Page([], 0)
        page.pieces.append(data)
        page.size += len(data)
        self._resident[page] = None
        self._resident_bytes += len(data) + _PIECE_OVERHEAD
        if self._resident_bytes > self._memory_bytes:
            self._flush()
        return page

    def take(self, page: Page) -> Buffer:
        """Return a page's bytes and release the page."""
        if pieces := page.pieces:
            del self._resident[page]
            self._resident_bytes -= page.size + len(pieces) * _PIECE_OVERHEAD
            return pieces[0] if len(pieces) == 1 else bytearray().join(pieces)
        with self._system.open_input_file(page.file) as file:
            data = bytearray(file.read_at(page.size, page.offset))
        self._unread[page.file] -= 1
        if not self._unread[page.file]:
            self._system.delete_file(page.file)
        return data

    def _flush(self) -> None:
        self._system, spill_dir = fs.FileSystem.from_uri(
            self._folder.replace("s3a://", "s3://", 1)
        )
        self._system.create_dir(spill_dir)
        path = f"{spill_dir}/{uuid.uuid4().hex}.pages"
        with self._system.open_output_stream(path) as file:
            for page in self._resident:
                page.file, page.offset = path, file.tell()
                file.write(b"".join(page.pieces))
                page.pieces.clear()
        self._unread[path] = len(self._resident)
        self._resident, self._resident_bytes = {}, 0
        self.files_written += 1


class RecordBuffer:
    """A spillable buffer of records that can be popped in FIFO or LIFO order."""

    def __init__(self, spill: SpillManager, dtype: np.dtype):
        self._spill, self._dtype = spill, np.dtype(dtype)
        self._pages: deque[Page] = deque()
        self._rows = 0

    def __len__(self) -> int:
        return self._rows

    def append(self, records: np.ndarray) -> None:
        """Append records, taking ownership. Small appends share a page to limit the page count."""
        data = np.ascontiguousarray(records).view(np.uint8)
        last_page = self._pages[-1] if self._pages else None
        if (
            last_page
            and last_page.pieces
            and last_page.size < self._spill.chunk_rows * self._dtype.itemsize
        ):
            self._spill.keep(data, last_page)
        elif len(records):
            self._pages.append(self._spill.keep(data))
        self._rows += len(records)

    def pop(self, n_rows: int, from_end: bool = False) -> np.ndarray:
        """Remove and return the first ``n_rows`` records, or the last in reverse if ``from_end``."""
        n_rows = min(n_rows, self._rows)
        self._rows -= n_rows
        remaining_bytes = n_rows * self._dtype.itemsize
        pieces = []
        while remaining_bytes:
            page = self._pages.pop() if from_end else self._pages.popleft()
            data = memoryview(self._spill.take(page))
            if len(data) > remaining_bytes and from_end:
                self._pages.append(self._spill.keep(data[:-remaining_bytes]))
            elif len(data) > remaining_bytes:
                self._pages.appendleft(self._spill.keep(data[remaining_bytes:]))
            pieces.append(
                data[-remaining_bytes:] if from_end else data[:remaining_bytes]
            )
            remaining_bytes -= len(pieces[-1])
        if len(pieces) != 1:
            pieces = [bytearray().join(pieces[::-1] if from_end else pieces)]
        records = np.frombuffer(pieces[0], self._dtype)
        return records.take(np.arange(n_rows)[::-1]) if from_end else records


class BucketQueue:
    """A stable priority queue on the ``key`` field: equal keys keep their insertion order.

    There is one bucket per splitter and one per range between splitters. An odd-numbered bucket
    therefore holds a single key, is already sorted and may be any size. The splitters must be
    close enough for each even-numbered bucket to be sorted in memory. Single-byte keys need no
    splitters.
    """

    def __init__(
        self, spill: SpillManager, dtype: np.dtype, splitters: np.ndarray | None
    ):
        self.spill = spill
        self._dtype = dtype
        self._splitters = splitters
        self.bucket_count = 2 * (256 if splitters is None else len(splitters)) + 1
        self.buckets: dict[int, RecordBuffer] = defaultdict(
            lambda: RecordBuffer(spill, dtype)
        )

    def similar(self) -> BucketQueue:
        """Return an empty queue with the same bucket boundaries."""
        return BucketQueue(self.spill, self._dtype, self._splitters)

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket index of each key."""
        if self._splitters is None:
            return 2 * keys.astype(np.uint16) + 1
        splitter_indices = np.searchsorted(self._splitters, keys)
        buckets = 2 * splitter_indices + (
            self._splitters.take(splitter_indices, mode="clip") == keys
        )
        return buckets.astype(np.min_scalar_type(self.bucket_count))

    def lie_in_gap(self, keys: np.ndarray, bucket: int) -> np.ndarray:
        """Return a mask of the keys that fall in the range of the even-numbered ``bucket``."""
        splitter_index = bucket // 2
        in_range = np.ones(len(keys), bool)
        if splitter_index:
            in_range &= keys > self._splitters[splitter_index - 1]
        if splitter_index < len(self._splitters):
            in_range &= keys < self._splitters[splitter_index]
        return in_range

    def push(self, records: np.ndarray) -> None:
        """Add records to the queue."""
        buckets = self.bucket_of(records["key"])
        order = np.argsort(buckets, kind="stable")
        counts = np.bincount(buckets)
        for bucket in np.flatnonzero(counts).tolist():
            self.buckets[bucket].append(records.take(order[: counts[bucket]]))
            order = order[counts[bucket] :]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove all records and yield them in chunks, in ascending key order."""
        for bucket, buffer in sorted(self.buckets.items()):
            while buffer:
                records = buffer.pop(
                    self.spill.chunk_rows if bucket % 2 else len(buffer)
                )
                yield records.take(
                    np.argsort(_downcast_keys(records["key"]), kind="stable")
                )


class UniqueKeyQueue(BucketQueue):
    """A bucket queue for unique keys from 0 to ``limit``."""

    def __init__(self, spill: SpillManager, dtype: np.dtype, limit: int):
        super().__init__(spill, dtype, np.arange(0, limit + 1, spill.chunk_rows))

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket index of each key, using division instead of a binary search."""
        return 2 * (keys // self.spill.chunk_rows).astype(
            np.min_scalar_type(self.bucket_count)
        )


def _downcast_keys(keys: np.ndarray) -> np.ndarray:
    """Shift and downcast integer keys, preserving their order.

    NumPy sorts integers of up to 16 bits in linear time.
    """
    if keys.dtype.kind not in "iu":
        return keys
    shifted_keys = keys - keys.min()
    return shifted_keys.astype(np.min_scalar_type(shifted_keys.max()))
