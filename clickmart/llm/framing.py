"""Length-delimited records with masked CRC-32C checksums, as in TFRecord files.

A frame is the payload's length (8 bytes), the checksum of that length (4), the payload, and the
checksum of the payload (4). Integers are little-endian.
"""

from collections.abc import Sequence

import numpy as np

from clickmart.llm.arrays import lengths_to_offsets

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES

# The reflected Castagnoli polynomial, and the masking constant added to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_LANE_BYTES = 64


def _build_lane_tables() -> np.ndarray:
    """Build lookup tables of the CRC remainder for each byte value at each lane position."""
    remainders = np.arange(256, dtype=np.uint32)
    tables = []
    for _ in range(_LANE_BYTES):
        for _ in range(8):
            remainders = remainders >> 1 ^ (remainders & 1) * _POLYNOMIAL
        tables.append(remainders)
    return np.stack(tables[::-1])


def _preamble() -> bytes:
    """Return the four bytes that advance a zeroed CRC register to its initial value (all ones)."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(CHECKSUM_BYTES, "little")


_LANE_TABLES = _build_lane_tables()
_PREAMBLE = _preamble()


def _advance_crc(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [tables[byte][registers >> 8 * byte & 255] for byte in range(4)]
    )


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A CRC is linear, so all messages are split into lanes for a vectorized reduction. Each lane's
    remainder is then advanced past the remaining lanes of its message in power-of-two steps.
    """
    sizes = np.fromiter(map(len, messages), np.int64, len(messages)) + len(_PREAMBLE)
    lane_counts = -(-sizes // _LANE_BYTES)
    widths = (lane_counts * _LANE_BYTES).tolist()
    padded = b"".join(
        (_PREAMBLE + msg).rjust(width, b"\0") for msg, width in zip(messages, widths)
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES)
    registers = np.zeros(len(lanes), np.uint32)
    for table, column in zip(_LANE_TABLES, lanes.T):
        registers ^= table.take(column)
    offsets = lengths_to_offsets(lane_counts)
    remaining = np.repeat(offsets[1:] - 1, lane_counts) - np.arange(len(lanes))
    tables = _LANE_TABLES[:4]
    while remaining.any():
        to_advance = np.flatnonzero(remaining & 1)
        registers[to_advance] = _advance_crc(tables, registers[to_advance])
        remaining = remaining >> 1
        tables = _advance_crc(tables, tables)
    return ~np.bitwise_xor.reduceat(registers, offsets[:-1])


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    """Return masked CRCs. Masking avoids trivial checksums for data with embedded CRCs."""
    crcs = crc32c(messages)
    masked = (crcs >> 15 | crcs << 17) + _MASK_DELTA
    return [checksum.to_bytes(CHECKSUM_BYTES, "little") for checksum in masked.tolist()]


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a frame."""
    lengths = [len(payload).to_bytes(LENGTH_BYTES, "little") for payload in payloads]
    fields = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return list(map(b"".join, fields))


def decode_frames(frames: Sequence[bytes], source_name: str) -> list[bytes]:
    """Return the payload of each frame, raising `ValueError` on a length or checksum mismatch."""
    payloads = [frame[HEADER_BYTES:-CHECKSUM_BYTES] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise ValueError(f"A record in {source_name} is damaged.")
    return payloads


def split_frames(buffer: bytes, source_name: str) -> tuple[list[bytes], bytes]:
    """Split a buffer into complete frames and trailing bytes.

    If the trailing bytes contain a full header, its length checksum is verified.
    """
    frames, start = [], 0
    while start + HEADER_BYTES <= len(buffer):
        length = buffer[start : start + LENGTH_BYTES]
        end = start + HEADER_BYTES + int.from_bytes(length, "little") + CHECKSUM_BYTES
        if end > len(buffer):
            if not buffer.startswith(length + _masked_checksums([length])[0], start):
                raise ValueError(f"A record in {source_name} is damaged.")
            break
        frames.append(buffer[start:end])
        start = end
    return frames, buffer[start:]
