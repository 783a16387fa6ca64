"""Binary format of the independently decodable blocks in a token file. Values are little-endian.

header      magic, block size, start, token/document/lane counts, table CRC, token id CRC
documents   one int64 id per document, then one uint32 token count per document
checkpoint  one uint64 rANS state per lane
stream      uint32 words
trailer     CRC-32 of all preceding sections
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

from caremart.llm.tokens.rans import CorruptBlockError, FrequencyTable

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sQQQIIII")
_TRAILER = struct.Struct("<I")


@dataclass(frozen=True)
class Block:
    """Token ids of complete, consecutive documents. `start` is their token offset in the corpus."""

    start: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def pack(self, table: FrequencyTable) -> bytes:
        states, words = table.encode(self.ids)
        sections = (
            (self.doc_ids, "<i8"),
            (self.lengths, "<u4"),
            (states, "<u8"),
            (words, "<u4"),
        )
        body = b"".join(values.astype(dtype).tobytes() for values, dtype in sections)
        size = _HEADER.size + len(body) + _TRAILER.size
        counts = (len(self.ids), len(self.doc_ids), len(states))
        checksums = (table.checksum, zlib.crc32(self.ids.astype("<u4")))
        packed = _HEADER.pack(_MAGIC, size, self.start, *counts, *checksums) + body
        return packed + _TRAILER.pack(zlib.crc32(packed))

    @classmethod
    def unpack(cls, packed: bytes, table: FrequencyTable) -> Block:
        content = memoryview(packed)[: -_TRAILER.size]
        trailer = packed[-_TRAILER.size :]
        if (
            not packed.startswith(_MAGIC)
            or _TRAILER.pack(zlib.crc32(content)) != trailer
        ):
            raise CorruptBlockError("A block is damaged")
        _, _, start, n_ids, n_docs, n_lanes, table_crc, ids_crc = _HEADER.unpack_from(
            content
        )
        if table_crc != table.checksum:
            raise CorruptBlockError("A block was written with another frequency table")

        sections, offset = [], _HEADER.size
        for dtype, count in (
            ("<i8", n_docs),
            ("<u4", n_docs),
            ("<u8", n_lanes),
            ("<u4", -1),
        ):
            sections.append(np.frombuffer(content[offset:], dtype, count).copy())
            offset += sections[-1].nbytes
        doc_ids, lengths, states, words = sections
        ids = table.decode(states, words, n_ids)
        if zlib.crc32(ids) != ids_crc:
            raise CorruptBlockError("The decoded ids fail their checksum")
        return cls(start, doc_ids, lengths, ids)
