"""Read and write token id files in the Zstandard seekable format, which any ``zstd`` tool can decompress sequentially.

File layout (all numbers are little-endian):

* one independent Zstandard frame per document, containing its token ids as 16- or 32-bit unsigned integers;
* a skippable frame with the token id width in bytes, followed by each document's id and a not-null flag;
* the seek table: the compressed size, decompressed size and checksum (low 32 bits of the XXH64 of the decompressed
  bytes) of every preceding frame, followed by the frame count, a checksum flag and a magic number.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers for the two skippable frame types and for the last four bytes of a seekable file.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER = "<II"
_FOOTER = "<IBI"
_ENTRY = "<III"
_DOCUMENT = "<q?"
_HEADER_BYTES, _FOOTER_BYTES, _ENTRY_BYTES = map(
    struct.calcsize, (_HEADER, _FOOTER, _ENTRY)
)


class CorruptFileError(ValueError):
    """Raised when a token file's seek table is missing or does not match its contents."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class TokenFileWriter:
    """Appends documents to a stream. Only the seek table and document ids are buffered until it is closed."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 1):
        self.frames = self.size = 0
        self._stream = stream
        self._id_type = f"<u{id_bytes}"
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self._documents = bytearray([id_bytes])

    def _append(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.frames += 1
        self.size += len(frame) + _ENTRY_BYTES

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._append(self._compressor.compress(uncompressed), uncompressed)
        self._documents += struct.pack(_DOCUMENT, doc_id or 0, doc_id is not None)

    def close(self) -> None:
        """Write the document ids and the seek table, and close the stream."""
        self._append(
            _build_skippable_frame(_DOCUMENTS_MAGIC, bytes(self._documents)), b""
        )
        footer = struct.pack(_FOOTER, self.frames, _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )
        self._stream.close()


class TokenFileReader:
    """Random-access reader that loads the file's trailing metadata and then reads frames on demand.

    ``doc_ids`` lists the document id of each frame, and ``starts`` the token offset at which each document begins.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER_BYTES
        if table_end < 0:
            raise CorruptFileError("the file is too short to hold a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end)
        )
        table_bytes = n_frames * _ENTRY_BYTES
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or not 0 < table_bytes <= table_end:
            raise CorruptFileError("the file does not end with a seek table")
        seek_table = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), "<u4"
        ).reshape(-1, 3)
        self._stored, decompressed_sizes, self._checksums = seek_table.T.astype(
            np.int64
        )
        self._offsets = np.cumsum(self._stored) - self._stored
        if self._stored.sum() + _HEADER_BYTES + table_bytes != table_end:
            raise CorruptFileError("the frames do not add up to the size of the file")

        metadata = self._stored_frame(n_frames - 1)[_HEADER_BYTES:]
        self._id_type = f"<u{metadata[0]}"
        self.doc_ids = [
            doc_id if has_id else None
            for doc_id, has_id in struct.iter_unpack(_DOCUMENT, metadata[1:])
        ]
        self.starts = (np.cumsum(decompressed_sizes) - decompressed_sizes)[
            :-1
        ] // metadata[0]

    def _stored_frame(self, frame_index: int) -> bytes:
        return self._file.read_at(self._stored[frame_index], self._offsets[frame_index])

    def ids(self, frame_index: int) -> np.ndarray:
        """Return one document's token ids. Raises :class:`CorruptFileError` if decompression or the checksum fails."""
        try:
            decompressed = self._decompressor.decompress(
                self._stored_frame(frame_index)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(decompressed) != self._checksums[frame_index]:
            raise CorruptFileError(f"frame {frame_index} does not have its checksum")
        return np.frombuffer(decompressed, self._id_type)
