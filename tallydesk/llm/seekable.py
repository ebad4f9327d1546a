"""Read and write tokenized documents in the Zstandard seekable format.

=================  ======================================================================
Document frames    One independent frame per document: little-endian 32-bit token ids
Id frame           Skippable; each document's 8-byte id and a validity byte (0 for null)
Seek table         Skippable; per-frame compressed size, raw size and checksum; a footer
=================  ======================================================================

Any Zstandard tool can decompress the whole file to the raw token ids. A reader that uses the seek table can
fetch and decompress only the frames it needs.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, footer and table entry layouts of the seekable format. The id frame may use any skippable magic.
ID_FRAME_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")

DOC_ID_STRUCT = struct.Struct("<q?")
TOKEN_DTYPE = np.dtype("<u4")


class DamagedFile(OSError):
    """Raised when a token file is truncated, corrupted or in an unexpected format."""


def write_frames(
    file: BinaryIO, documents: Iterable[tuple[int | None, bytes]], level: int
) -> None:
    """Write one frame per (document id, packed token ids) pair, followed by the id frame and the seek table."""
    compress = zstandard.ZstdCompressor(level).compress
    packed_doc_ids = bytearray()
    seek_table = bytearray()

    def append_frame(frame: bytes, uncompressed: bytes) -> None:
        file.write(frame)
        seek_table.extend(
            ENTRY.pack(len(frame), len(uncompressed), _checksum(uncompressed))
        )

    for doc_id, tokens in documents:
        append_frame(compress(tokens), tokens)
        packed_doc_ids += DOC_ID_STRUCT.pack(doc_id or 0, doc_id is not None)
    append_frame(_pack_skippable_frame(ID_FRAME_MAGIC, packed_doc_ids), b"")
    footer = FOOTER.pack(len(seek_table) // ENTRY.size, HAS_CHECKSUMS, FOOTER_MAGIC)
    file.write(_pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer))


class FrameReader:
    """Provides random access to the documents in an open file. Initialization reads only the trailing metadata."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_offset = file.seek(0, 2) - FOOTER.size
        num_frames, flags, magic = FOOTER.unpack(self._read(footer_offset, FOOTER.size))
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise DamagedFile("the file does not end in a seek table with checksums")
        table_offset = footer_offset - num_frames * ENTRY.size
        entries = (
            np.frombuffer(self._read(table_offset, num_frames * ENTRY.size), "<u4")
            .reshape(num_frames, 3)
            .astype(np.int64)
        )
        self._sizes, uncompressed_sizes, self._checksums = entries.T
        self._offsets = np.cumsum(self._sizes) - self._sizes
        if self._sizes.sum() + SKIPPABLE_HEADER.size != table_offset:
            raise DamagedFile("the seek table does not account for the file")
        packed_doc_ids = self._frame(num_frames - 1)[SKIPPABLE_HEADER.size :]
        self.doc_ids = [
            doc_id if has_id else None
            for doc_id, has_id in DOC_ID_STRUCT.iter_unpack(packed_doc_ids)
        ]
        self.tokens_before = (
            np.cumsum(uncompressed_sizes) - uncompressed_sizes
        ) // TOKEN_DTYPE.itemsize

    def tokens(self, frame_index: int) -> bytes:
        """Return one document's packed token ids after verifying their checksum."""
        try:
            uncompressed = self._decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise DamagedFile(f"frame {frame_index} cannot be decompressed") from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise DamagedFile(f"frame {frame_index} does not match its checksum")
        return uncompressed

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._sizes[frame_index])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise DamagedFile("the file is shorter than its seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(uncompressed: bytes) -> int:
    return xxhash.xxh64_intdigest(uncompressed) & 0xFFFFFFFF
