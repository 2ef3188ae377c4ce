"""Writing small PNG files with zlib and struct, for tests."""

import struct
import zlib


def _chunk(kind: bytes, body: bytes) -> bytes:
    return (struct.pack(">I", len(body)) + kind + body
            + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))


def png(rows, color_type=2, palette=None, filter_type=0, bit_depth=8) -> bytes:
    """Encode ``rows`` (lists of per-pixel tuples or ints) as a PNG."""
    height, width = len(rows), len(rows[0])
    raw = b""
    for row in rows:
        line = b"".join(bytes(px if isinstance(px, tuple) else (px,)) for px in row)
        if filter_type == 1:
            bpp = len(row[0]) if isinstance(row[0], tuple) else 1
            line = bytes((line[i] - (line[i - bpp] if i >= bpp else 0)) & 0xFF
                         for i in range(len(line)))
        raw += bytes([filter_type]) + line
    out = b"\x89PNG\r\n\x1a\n"
    out += _chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, bit_depth, color_type, 0, 0, 0))
    if palette is not None:
        out += _chunk(b"PLTE", b"".join(bytes(c) for c in palette))
    out += _chunk(b"IDAT", zlib.compress(raw))
    out += _chunk(b"IEND", b"")
    return out
