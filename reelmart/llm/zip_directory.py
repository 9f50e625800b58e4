"""Locate the members of a ZIP file with a few range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

_STORED, _DEFLATED = 0, 8
_END = b"PK\5\6"
_ZIP64_LOCATOR = b"PK\6\7"
_ZIP64_END = b"PK\6\6"
_CENTRAL = b"PK\1\2"
_LOCAL = b"PK\3\4"
_END_SIZE = 22
_LOCATOR_SIZE = 20
_ZIP64_END_SIZE = 56
_CENTRAL_SIZE = 46
_LOCAL_SIZE = 30
_LONGEST_COMMENT = 0xFFFF
_SEE_ZIP64 = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """An entry of the central directory. ``size`` is what the member's data takes up in the ZIP file."""

    name: str
    method: int
    crc: int
    size: int
    header_offset: int

    @property
    def is_stored(self) -> bool:
        """Whether the data is uncompressed and therefore supports range reads."""
        return self.method == _STORED

    def locate(self, file: pa.NativeFile) -> int:
        """Return the data offset using the local header, whose extra field may differ from the central directory's."""
        name_size, extra_size = _unpack_fields(
            file.read_at(_LOCAL_SIZE, self.header_offset), _LOCAL, "<26x2H"
        )
        return self.header_offset + _LOCAL_SIZE + name_size + extra_size

    def stream(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the uncompressed content of a stored or deflated member in chunks, then verify its CRC."""
        if self.method not in (_STORED, _DEFLATED):
            raise ValueError(f"{self.name} uses compression method {self.method}")
        start = self.locate(file)
        crc = 0
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for offset in range(0, self.size, _READ_BYTES):
            chunk = file.read_at(min(_READ_BYTES, self.size - offset), start + offset)
            chunk = chunk if self.is_stored else decompressor.decompress(chunk)
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ValueError(f"{self.name} does not match its CRC")


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members by name, from the central directory alone."""
    size, offset = _find_directory(file)
    directory = memoryview(file.read_at(size, offset))
    members = {}
    while directory:
        (
            flags,
            method,
            crc,
            compress_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack_fields(directory, _CENTRAL, "<8x2H4x3I3H8xI")
        extra_start = _CENTRAL_SIZE + name_size
        name = bytes(directory[_CENTRAL_SIZE:extra_start]).decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, compress_size, header_offset = _apply_zip64_extra(
            [file_size, compress_size, header_offset],
            directory[extra_start : extra_start + extra_size],
        )
        members[name] = Member(name, method, crc, compress_size, header_offset)
        directory = directory[extra_start + extra_size + comment_size :]
    return members


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """The central directory's size and offset, from the end record or from its ZIP64 form if there is one."""
    tail_start = max(file.size() - _LOCATOR_SIZE - _END_SIZE - _LONGEST_COMMENT, 0)
    tail = file.read_at(file.size() - tail_start, tail_start)
    eocd_pos = max(len(tail) - _END_SIZE + len(_END), 0)
    # The signature may also appear in the archive comment, so accept only a record whose comment ends at EOF.
    while (eocd_pos := tail.rfind(_END, 0, eocd_pos)) >= 0:
        size, offset, comment_size = _unpack_fields(tail[eocd_pos:], _END, "<12x2IH")
        if eocd_pos + _END_SIZE + comment_size == len(tail):
            break
    else:
        raise ValueError("no end of a central directory")
    if eocd_pos >= _LOCATOR_SIZE and tail.startswith(
        _ZIP64_LOCATOR, eocd_pos - _LOCATOR_SIZE
    ):
        (zip64_eocd_offset,) = _unpack_fields(
            tail[eocd_pos - _LOCATOR_SIZE :], _ZIP64_LOCATOR, "<8xQ"
        )
        size, offset = _unpack_fields(
            file.read_at(_ZIP64_END_SIZE, zip64_eocd_offset), _ZIP64_END, "<40x2Q"
        )
    if offset + size > file.size():
        raise ValueError("the central directory lies outside the file")
    return size, offset


def _apply_zip64_extra(values: list[int], extra: memoryview) -> list[int]:
    """Replace overflowed 32-bit values with those in the ZIP64 extra field, which stores only overflowed values."""
    overflow_indices = [
        index for index, value in enumerate(values) if value == _SEE_ZIP64
    ]
    while overflow_indices:
        header_id, size = _unpack_fields(extra, b"", "<2H")
        if header_id == _ZIP64_FIELD:
            zip64_values = dict(
                zip(
                    overflow_indices,
                    _unpack_fields(extra, b"", f"<4x{len(overflow_indices)}Q"),
                )
            )
            return [
                zip64_values.get(index, value) for index, value in enumerate(values)
            ]
        extra = extra[4 + size :]
    return values


def _unpack_fields(
    record: bytes | memoryview, signature: bytes, fmt: str
) -> tuple[int, ...]:
    if record[: len(signature)] != signature or len(record) < struct.calcsize(fmt):
        raise ValueError("damaged ZIP structure")
    return struct.unpack_from(fmt, record)
