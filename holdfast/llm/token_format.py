"""Token shard file format, readable by a training job without Spark.

A shard stores the token ids of complete documents, split into fixed-size chunks. Each chunk is
transposed into byte planes or bit planes, and each plane is stored as a checksummed zstandard
frame. High-order and low-order planes have very different distributions, so they compress better
separately. All numbers are little-endian::

    frames       ordered by chunk, least significant plane first
    chunk index  uint64 start offset of each frame, then the end offset of the last frame
    documents    int64 document id, uint8 has-id flag, int64 token count
    trailer      uint64 token count, uint64 document count, uint32 ids per chunk,
                 uint8 bytes per id, uint8 planes per chunk, magic bytes
"""

import struct
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard

from holdfast.llm.ragged import lengths_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_MAGIC_BYTES = b"HFTOKEN1"
_TRAILER = struct.Struct("<QQIBB8s")


class ShardLayout(NamedTuple):
    """Shard storage options: ids per chunk, ``"byte"`` or ``"bit"`` planes, and zstandard level."""

    chunk_ids: int = 65_536
    planes: str = "byte"
    level: int = 3


def write_shard(
    out: BinaryIO, ids: np.ndarray, documents: np.ndarray, layout: ShardLayout
) -> None:
    """Write a shard from unsigned little-endian token ids and ``DOCUMENT_DTYPE`` records."""
    compressor = zstandard.ZstdCompressor(level=layout.level, write_checksum=True)
    planes_per_chunk = ids.itemsize * {"byte": 1, "bit": 8}[layout.planes]
    frame_sizes = []
    for start in range(0, len(ids), layout.chunk_ids):
        planes = (
            ids[start : start + layout.chunk_ids]
            .view(np.uint8)
            .reshape(-1, ids.itemsize)
            .T
        )
        if layout.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        frame_sizes += [
            out.write(compressor.compress(plane.tobytes())) for plane in planes
        ]
    out.write(lengths_to_offsets(frame_sizes).astype("<u8").tobytes())
    out.write(documents.tobytes())
    trailer_fields = (
        len(ids),
        len(documents),
        layout.chunk_ids,
        ids.itemsize,
        planes_per_chunk,
    )
    out.write(_TRAILER.pack(*trailer_fields, _MAGIC_BYTES))


class ShardReader:
    """Random-access reader for the token ids in a seekable shard file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        trailer_offset = file.seek(0, 2) - _TRAILER.size
        trailer = self._bytes(max(trailer_offset, 0), _TRAILER.size)
        if trailer_offset < 0 or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("Not a complete token shard")
        self.n_ids, num_documents, self._chunk_ids, bytes_per_id, self._planes, _ = (
            _TRAILER.unpack(trailer)
        )
        self.id_type = np.dtype(f"<u{bytes_per_id}")
        num_frames = -(-self.n_ids // self._chunk_ids) * self._planes
        index_bytes = 8 * (num_frames + 1)
        document_bytes = DOCUMENT_DTYPE.itemsize * num_documents
        footer = self._bytes(
            trailer_offset - index_bytes - document_bytes, index_bytes + document_bytes
        )
        self._offsets = np.frombuffer(footer[:index_bytes], "<u8").tolist()
        self.documents = np.frombuffer(footer[index_bytes:], DOCUMENT_DTYPE)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the chunks that contain them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"Ids {start} to {stop} are not within the shard's {self.n_ids}"
            )
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(index)
            for index in range(first_chunk, -(-stop // self._chunk_ids))
        ]
        return np.concatenate([np.empty(0, self.id_type), *chunks])[
            offset : offset + stop - start
        ]

    def _chunk(self, index: int) -> np.ndarray:
        offsets = self._offsets[index * self._planes : (index + 1) * self._planes + 1]
        compressed = self._bytes(offsets[0], offsets[-1] - offsets[0])
        frames = (
            compressed[start - offsets[0] : end - offsets[0]]
            for start, end in zip(offsets, offsets[1:])
        )
        planes = np.stack(
            [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
        )
        if self._planes > self.id_type.itemsize:
            num_ids = min(self._chunk_ids, self.n_ids - index * self._chunk_ids)
            bits = np.unpackbits(planes, axis=1, count=num_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(list(planes), axis=1).view(self.id_type).ravel()

    def _bytes(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
