"""Words of many texts at once, found by classes of bytes with numpy.

Only ASCII characters separate words, so the bytes of a word are whole
characters in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The bytes 0 to 255 with A to Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def classes(**groups: bytes) -> np.ndarray:
    """A table with 0 for every byte, and 1, 2, ... for the bytes of each group in turn."""
    table = np.zeros(256, np.uint8)
    for number, members in enumerate(groups.values(), 1):
        table[np.frombuffer(members, np.uint8)] = number
    return table


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends; a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[places[0]:places[-1]], places - places[0]


def first_of_run(inside: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each byte begins a run of ``inside`` bytes; runs end with their text."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = places[:-1][np.diff(places) > 0]
    first[starts] = inside[starts]
    return first


def cut(data: np.ndarray, inside: np.ndarray, first: np.ndarray) -> pa.Array:
    """The runs of ``inside`` bytes as one binary array, a new one beginning at every ``first`` byte."""
    kept = data[inside]
    offsets = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in larger batches of about ``size`` bytes of ``column``."""
    waiting, total = [], 0
    for batch in batches:
        waiting.append(batch)
        total += batch[column].nbytes
        if total >= size:
            yield _joined(waiting)
            waiting, total = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(batches) if len(batches) > 1 else batches[0]
