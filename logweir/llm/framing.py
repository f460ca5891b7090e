"""The binary format of token records. All numbers are little-endian.

    frame   = payload length (u64), length checksum (u32), payload, payload checksum (u32)
    payload = doc_id (i64), doc_id presence flag (u8), bytes per token id (u8, 2 or 4), token ids

Checksums are CRC-32 values masked by a rotation and an offset. Without the mask, a checksum over data with
embedded checksums, such as a file of frames, would be much weaker.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np

_LENGTH, _CHECKSUM, _DOCUMENT = "<Q", "<I", "<q?B"
_MASK_ROTATION, _MASK_OFFSET = 15, 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a record is truncated or does not match its checksum."""


def masked_checksum(data: bytes) -> bytes:
    """Return the four-byte masked CRC-32 that follows `data` in a frame."""
    crc = zlib.crc32(data)
    rotated = (crc >> _MASK_ROTATION) | (crc << (32 - _MASK_ROTATION))
    return struct.pack(_CHECKSUM, (rotated + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Encode one record as a frame. `token_ids` must be unsigned 2-byte or 4-byte integers."""
    payload = (
        struct.pack(_DOCUMENT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_frame(file: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the record at the current file position and return its document id and token ids."""
    (length,) = struct.unpack(_LENGTH, _read_checked(file, struct.calcsize(_LENGTH)))
    payload = _read_checked(file, length)
    doc_id, has_id, itemsize = struct.unpack_from(_DOCUMENT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{itemsize}", offset=struct.calcsize(_DOCUMENT)
    )


def _read_checked(file: BinaryIO, size: int) -> bytes:
    content = file.read(size + struct.calcsize(_CHECKSUM))
    data, checksum = content[:size], content[size:]
    if checksum != masked_checksum(data):
        reason = (
            "is cut off"
            if len(checksum) < struct.calcsize(_CHECKSUM)
            else "fails its checksum"
        )
        raise CorruptRecord(f"the record before byte {file.tell()} {reason}")
    return data
