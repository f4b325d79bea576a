"""Token file format: concatenated token ids followed by an index of document offsets.

The layout is little-endian and contains, in order: the token ids (two or four bytes each); the
document boundaries, from 0 to the token count; the ``doc_id`` values, relative to the first one;
and a footer. The boundaries and ``doc_id`` values are Elias-Fano encoded. Token ids start at byte
0, so a training job can memory-map the file directly.
"""

import re
import struct

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from flightmart.llm.arrays import lengths_to_bounds
from flightmart.llm.elias_fano import EliasFano, encode_sequence

# Byte sizes of the encoded boundaries and doc_ids, first doc_id, bytes per token id, magic bytes.
_FOOTER_FORMAT = "<IIqB7s"
_MAGIC = b"TOKENS1"


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", location)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


class TokenFileWriter:
    """Streaming token file writer. Documents must be in ascending ``doc_id`` order, nulls first."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents whose token ids are given as a ragged array."""
        self._stream.write(ids.astype(f"<u{self._id_bytes}"))
        self._doc_ids.append(np.array(doc_ids.drop_null(), np.int64))
        self._lengths.append(np.diff(bounds))
        self.n_docs += len(doc_ids)
        self.n_tokens += len(ids)

    def close(self) -> None:
        """Write the index and close the stream."""
        doc_ids = np.concatenate(self._doc_ids)
        first_doc_id = doc_ids[0] if len(doc_ids) else 0
        encoded_bounds = encode_sequence(
            lengths_to_bounds(np.concatenate(self._lengths))
        )
        encoded_doc_ids = encode_sequence((doc_ids - first_doc_id).view(np.uint64))
        footer = struct.pack(
            _FOOTER_FORMAT,
            len(encoded_bounds),
            len(encoded_doc_ids),
            first_doc_id,
            self._id_bytes,
            _MAGIC,
        )
        self._stream.write(encoded_bounds + encoded_doc_ids + footer)
        self._stream.close()


class TokenFile:
    """Random-access reader for a token file. Only the index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        bounds_size, doc_ids_size, self._first, self._id_bytes, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        doc_ids_offset = footer_offset - doc_ids_size
        self._boundaries = EliasFano(
            file.read_at(bounds_size, doc_ids_offset - bounds_size)
        )
        self._names = EliasFano(file.read_at(doc_ids_size, doc_ids_offset))

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.ids(*self.bounds(index, index + 1))

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, stop)``, plus the final end offset."""
        return self._boundaries.take(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` values of documents ``[start, stop)``."""
        indices = np.arange(start, stop) - (len(self) - len(self._names))
        values = np.zeros(len(indices), np.int64)
        values[indices >= 0] = (
            self._names.take(indices[indices >= 0]).view(np.int64) + self._first
        )
        return pa.array(values, mask=indices < 0)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, ignoring document boundaries."""
        data = self._file.read_at(
            (stop - start) * self._id_bytes, start * self._id_bytes
        )
        return np.frombuffer(data, f"<u{self._id_bytes}")
