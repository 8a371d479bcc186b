"""Binary record format for writing token ID sequences to files and reading them back by offset.

All numbers are little-endian::

    record    u64 length | u32 masked CRC-32 of those 8 bytes | sequence | u32 masked CRC-32 of the sequence
    sequence  u8 bytes per token ID | u8 has-document-ID flag | i64 document ID | token IDs

The length has its own checksum, so a corrupt length is never used to locate the next record.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType

_LENGTH = "<Q"
_CHECKSUM = "<I"
_SEQUENCE_HEAD = "<B?q"
# Added to the rotated CRC so that zeroed bytes and data with an embedded checksum do not pass validation by accident.
_MASK_DELTA = 0xA282EAD8
_FETCH_BYTES = 4 * 2**20
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

INDEX_ENTRY_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in (
            "lane",
            "record",
            "start",
            "doc_id",
            "n_tokens",
            "offset",
            "n_bytes",
        )
    ]
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


class Record(NamedTuple):
    """The token IDs of one document."""

    doc_id: int | None
    ids: np.ndarray


class _FramedRecord(NamedTuple):
    """A serialized record and its position within its lane."""

    lane: int
    file_number: int
    record: int
    start: int
    doc_id: int | None
    n_tokens: int
    data: bytes


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(record: Record) -> bytes:
    """Serialize a record to its on-disk format."""
    header = struct.pack(
        _SEQUENCE_HEAD,
        record.ids.itemsize,
        record.doc_id is not None,
        record.doc_id or 0,
    )
    sequence = header + record.ids.tobytes()
    length = struct.pack(_LENGTH, len(sequence))
    return b"".join(
        (length, masked_checksum(length), sequence, masked_checksum(sequence))
    )


def iter_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the stream's current position to its end. No index is required."""

    def verify_checksum(data: bytes, size: int) -> bytes:
        if len(data) < size or stream.read(
            struct.calcsize(_CHECKSUM)
        ) != masked_checksum(data):
            raise CorruptRecordError(
                "a record is cut short or does not match its checksum"
            )
        return data

    while length := stream.read(struct.calcsize(_LENGTH)):
        (size,) = struct.unpack(
            _LENGTH, verify_checksum(length, struct.calcsize(_LENGTH))
        )
        sequence = verify_checksum(stream.read(size), size)
        width, has_id, doc_id = struct.unpack_from(_SEQUENCE_HEAD, sequence)
        ids = np.frombuffer(
            sequence, f"<u{width}", offset=struct.calcsize(_SEQUENCE_HEAD)
        )
        yield Record(doc_id if has_id else None, ids)


def write_lanes(
    batches: Iterable[pa.RecordBatch], folder: str, id_type: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write rows of ``lane``, ``doc_id`` and ``ids`` in order, yielding an ``INDEX_ENTRY_SCHEMA`` batch per file.

    Each file is written to a temporary path and renamed once complete. Task attempts write identical bytes,
    so the first committed file is kept.
    """
    fs, root = _locate(folder)
    for (lane, file_number), framed_records in groupby(
        _frame_records(batches, id_type, file_bytes), attrgetter("lane", "file_number")
    ):
        name = f"{lane:08d}-{file_number:06d}.records"
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for _, _, *index_fields, data in framed_records:
                entries.append((name, lane, *index_fields, stream.tell(), len(data)))
                stream.write(data)
        if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
            fs.move(temp_path, f"{root}/{name}")
        else:
            fs.delete_file(temp_path)
        yield pa.record_batch(list(zip(*entries, strict=True)), INDEX_ENTRY_SCHEMA)


def fetch(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Yield each index entry's ``record`` and ``start`` with the ``doc_id`` and 32-bit ``ids`` read from its file."""
    for entries, blobs in _fetch_record_bytes(batches, folder):
        records = [
            _parse_indexed_record(blob, entry)
            for blob, entry in zip(blobs, entries.to_pylist(), strict=True)
        ]
        doc_ids = pa.array((record.doc_id for record in records), pa.int64())
        ids = pa.array(
            (record.ids.astype("<u4").tobytes() for record in records), pa.binary()
        )
        yield entries.select(["record", "start"]).append_column(
            "doc_id", doc_ids
        ).append_column("ids", ids)


def find_damage(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the index entries whose records ``fetch`` would reject, with the error message in ``problem``."""

    def get_parse_error(blob: bytes, entry: dict) -> str | None:
        try:
            _parse_indexed_record(blob, entry)
        except CorruptRecordError as error:
            return str(error)
        return None

    for entries, blobs in _fetch_record_bytes(batches, folder):
        errors = pa.array(map(get_parse_error, blobs, entries.to_pylist()), pa.string())
        yield entries.append_column("problem", errors).filter(errors.is_valid())


def _frame_records(
    batches: Iterable[pa.RecordBatch], id_type: str, file_bytes: int
) -> Iterator[_FramedRecord]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for lane, lane_rows in groupby(rows, itemgetter("lane")):
        n_bytes = n_tokens = 0
        for record_index, row in enumerate(lane_rows):
            ids = np.frombuffer(row["ids"], id_type)
            data = frame(Record(row["doc_id"], ids))
            yield _FramedRecord(
                lane,
                n_bytes // file_bytes,
                record_index,
                n_tokens,
                row["doc_id"],
                len(ids),
                data,
            )
            n_bytes = n_bytes + len(data)
            n_tokens = n_tokens + len(ids)


def _fetch_record_bytes(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of index entries with their bytes, opening each file once per chunk regardless of entry order."""
    fs, root = _locate(folder)
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // _FETCH_BYTES
        for entries in _split_at_gaps(batch, np.diff(chunk_ids) > 0):
            order = pc.sort_indices(
                entries, [("file", "ascending"), ("offset", "ascending")]
            ).to_numpy()
            blobs = [
                blob
                for file_entries in _split_by_file(entries.take(order))
                for blob in _read_byte_ranges(fs, root, file_entries)
            ]
            yield entries, [blobs[index] for index in np.argsort(order)]


def _read_byte_ranges(
    fs: FileSystem, root: str, entries: pa.RecordBatch
) -> list[bytes]:
    """Read one file's entries, sorted by offset, coalescing adjacent ranges. A missing file gives empty blobs."""
    try:
        file = fs.open_input_file(f"{root}/{entries['file'][0]}")
    except FileNotFoundError:
        return [b""] * len(entries)
    blobs = []
    with file:
        for run in _split_at_gaps(
            entries,
            np.diff(entries["offset"].to_numpy()) != entries["n_bytes"].to_numpy()[:-1],
        ):
            sizes, offset = run["n_bytes"].to_pylist(), min(
                run["offset"][0].as_py(), file.size()
            )
            blobs += map(io.BytesIO(file.read_at(sum(sizes), offset)).read, sizes)
    return blobs


def _parse_indexed_record(blob: bytes, entry: dict) -> Record:
    location = f"{entry['file']}, from byte {entry['offset']}"
    try:
        records = list(iter_records(io.BytesIO(blob)))
    except CorruptRecordError as error:
        raise CorruptRecordError(f"{location}: {error}") from None
    if [record.doc_id for record in records] != [entry["doc_id"]]:
        raise CorruptRecordError(
            f"{location}: the record that the index lists is not there"
        )
    return records[0]


def _split_by_file(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return _split_at_gaps(
        entries,
        pc.not_equal(entries["file"][1:], entries["file"][:-1]).to_numpy(
            zero_copy_only=False
        ),
    )


def _split_at_gaps(
    batch: pa.RecordBatch, is_gap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch at each gap. ``is_gap`` has one flag per pair of adjacent rows."""
    boundaries = [0, *(np.flatnonzero(is_gap) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in pairwise(boundaries) if end > start)


def _locate(folder: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
