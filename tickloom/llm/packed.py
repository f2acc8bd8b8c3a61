"""Sorting, aggregation and compression of rows stored as 64-bit integer columns."""

from collections.abc import Sequence

import numpy as np
import zstandard

# Values at or above this limit, and negative values, are stored separately so a few outliers do not widen a column.
LARGE = (1 << 24) - 1
_MIN_BYTES_TO_COMPRESS = 512
_DELTA_ENCODING_THRESHOLD = 0.4


def _split_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return [
        values.view(np.uint8)[position :: values.itemsize].copy()
        for position in range(width)
    ]


def pack_parts(columns: Sequence[np.ndarray], starts: Sequence[int]) -> list[bytes]:
    """Compress each row range delimited by ``starts``, using separate byte planes so small values compress well.

    Leading columns are delta-encoded where all earlier columns match the previous row, so sorted rows compress best.
    """
    bounds = np.append(starts, len(columns[0]))
    arrays = []
    num_delta_cols = 0
    same_prefix = np.ones(len(columns[0]), bool)
    same_prefix[bounds[bounds < len(same_prefix)]] = False
    for column in columns:
        column = np.ascontiguousarray(column, "<i8").view("<u8")
        if np.count_nonzero(same_prefix) > _DELTA_ENCODING_THRESHOLD * len(same_prefix):
            previous = np.roll(column, 1)
            previous *= same_prefix
            column = np.subtract(column, previous, out=previous)
            same_prefix &= column == 0
            num_delta_cols += 1
        large_idx = np.flatnonzero(column >= LARGE)
        arrays.append(
            (
                _split_byte_planes(np.minimum(column, LARGE).astype("<u4")),
                bounds.tolist(),
            )
        )
        arrays.append(
            (
                _split_byte_planes(column[large_idx]),
                np.searchsorted(large_idx, bounds).tolist(),
            )
        )

    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for part in range(len(starts)):
        shapes = [
            dim
            for planes, offsets in arrays
            for dim in (len(planes), offsets[part + 1] - offsets[part])
        ]
        stream = compressor.compressobj()
        blocks = [
            stream.compress(np.array([len(columns), num_delta_cols, *shapes], "<i4"))
        ]
        for plane in (
            plane[offsets[part] : offsets[part + 1]]
            for planes, offsets in arrays
            for plane in planes
        ):
            blocks.append(stream.compress(plane))
            if len(plane) >= _MIN_BYTES_TO_COMPRESS:
                blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*blocks, stream.flush()]))
    return payloads


def pack(columns: Sequence[np.ndarray]) -> bytes:
    return pack_parts(columns, [0])[0]


def unpack(payload: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    num_cols, num_delta_cols = np.frombuffer(data, "<i4", 2).tolist()
    shapes, offset = (
        np.frombuffer(data, "<i4", 4 * num_cols, offset=8)
        .reshape(num_cols, 2, 2)
        .tolist(),
        8 + 16 * num_cols,
    )

    def read_planes(width: int, size: int, out: np.ndarray) -> np.ndarray:
        nonlocal offset
        planes = np.frombuffer(data, np.uint8, width * size, offset).reshape(
            width, size
        )
        offset += planes.size
        for position, plane in enumerate(planes):
            out.view(np.uint8)[position::8] = plane
        return out

    columns = np.zeros((num_cols, shapes[0][0][1]), "<i8")
    is_run_start = np.arange(columns.shape[1]) == 0
    for col_idx, (column, (small_shape, large_shape)) in enumerate(
        zip(columns, shapes)
    ):
        read_planes(*small_shape, column)
        if large_shape[1]:
            column[column == LARGE] = read_planes(
                *large_shape, np.zeros(large_shape[1], "<i8")
            )
        if col_idx < num_delta_cols:
            starts = np.flatnonzero(is_run_start)
            is_run_start |= column != 0
            base_values = column[starts]
            column.cumsum(out=column)
            column -= np.repeat(
                column[starts] - base_values, np.diff(starts, append=len(column))
            )
    return columns


def sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of integers. Faster than ``reduceat`` on short runs; overflow in the running total cancels out."""
    if len(starts) == len(values):
        return values.astype(np.int64, copy=False)
    totals = np.zeros(len(values) + 1, np.int64)
    totals[1:] = values
    totals.cumsum(out=totals)
    return np.diff(totals.take(starts), append=totals[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def _rank_encode_large_values(column: np.ndarray) -> np.ndarray:
    """Narrow a column's range, preserving order, by replacing large values with ranks above the other values."""
    large_idx = np.flatnonzero(column.view(np.uint64) >= LARGE)
    if not len(large_idx):
        return column - column.min(initial=LARGE)
    encoded = column.copy()
    encoded[large_idx] = 0
    encoded[large_idx] = (
        encoded.max() + 1 + np.unique(column[large_idx], return_inverse=True)[1]
    )
    return encoded


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of 64-bit integers. Negative values sort among the large values.

    Each radix digit is as wide as will fit in a machine word alongside the row index, because NumPy's ``sort`` is
    many times faster than its ``argsort``.
    """
    row_idx = np.arange(len(columns[0]))
    row_bits = len(row_idx).bit_length()
    digits, used_bits = [], 64
    for column in map(_rank_encode_large_values, reversed(columns)):
        remaining_bits = int(column.max(initial=0)).bit_length()
        while remaining_bits > 0:
            if used_bits == 64:
                digits = [*digits, np.zeros_like(row_idx)]
                used_bits = row_bits
            digits[-1] |= column << used_bits
            packed_bits = min(remaining_bits, 64 - used_bits)
            remaining_bits = remaining_bits - packed_bits
            used_bits = used_bits + packed_bits
            if remaining_bits:
                column >>= packed_bits
    order = row_idx
    for digit in digits:
        keys = digit if order is row_idx else digit.take(order)
        keys |= row_idx
        keys.view(np.uint64).sort()
        keys &= (1 << row_bits) - 1
        order = keys if order is row_idx else order.take(keys)
    return order


def sum_by_key(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Group by ``keys`` and sum ``values``. Return the sorted, distinct key columns followed by the sums."""
    order = radix_argsort(*keys)
    keys = [key.take(order) for key in keys]
    starts = find_run_starts(*keys)
    return [key.take(starts) for key in keys] + [
        sum_runs(value.take(order), starts) for value in values
    ]
