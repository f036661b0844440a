"""Per-image NumPy helpers used inside Arrow tasks: decode, resize, tensor.

These run on executors, one Arrow batch at a time; Spark distributes the
images.  Decoding covers the lossless formats of the card collection, PNG
(non-interlaced, any colour type, 1-16 bits) and uncompressed BMP (24, 32 or
8-bit palette).  Any other bytes count as undecodable.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Rows unfiltered at once, to bound the memory for large photos.
STRIP_ROWS = 256


class DecodeError(ValueError):
    """The bytes are not an image this module can decode."""


def _unfilter_diagonally(filtered: np.ndarray, kinds: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Undo filters that need the pixels to the left, above and between, one anti-diagonal at a time.

    Diagonal d holds pixel d - y of every row y, so all its neighbours lie on
    the two diagonals before.  ``above`` is the row before the first; zeros stand
    for pixels left of the image.
    """
    height, width, lanes = filtered.shape
    y, x = np.indices((height, width))
    given = np.zeros((height + width, height, lanes), np.int16)
    given[y + x, y] = filtered
    done = np.zeros((height + width + 1, height + 1, lanes), np.int16)
    done[1:width + 1, 0] = above
    sub, up_only, average, paeth = (np.repeat((kinds == k)[:, None], lanes, axis=1) for k in (1, 2, 3, 4))
    for d in range(height + width - 1):
        left, up, corner = done[d + 1, 1:], done[d + 1, :-1], done[d, :-1]
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = left * sub + up * up_only + ((left + up) >> 1) * average + nearest * paeth
        done[d + 2, 1:] = (given[d] + guess) & 0xFF
        done[d + 2, d + 2:] = 0  # rows that begin on a later diagonal
    return done[y + x + 2, y + 1].astype(np.uint8)


def _unfilter_png(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo PNG scanline filters; returns (height, stride) uint8."""
    need = height * (stride + 1)
    if len(raw) < need:
        raise DecodeError("truncated image data")
    data = np.frombuffer(raw, dtype=np.uint8, count=need).reshape(height, stride + 1)
    kinds = data[:, 0]
    if kinds.max(initial=0) > 4:
        raise DecodeError(f"bad filter type {kinds.max()}")
    if kinds.max(initial=0) > 2:
        pixels = np.zeros((height, stride // bpp, bpp), np.uint8)
        above = np.zeros_like(pixels[0])
        for y in range(0, height, STRIP_ROWS):
            strip = slice(y, min(height, y + STRIP_ROWS))
            pixels[strip] = _unfilter_diagonally(data[strip, 1:].reshape(-1, *above.shape), kinds[strip], above)
            above = pixels[strip][-1]
        return pixels.reshape(height, stride)
    rows = data[:, 1:].astype(np.int32)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        kind = kinds[y]
        cur = rows[y]
        if kind == 0:
            line = cur
        elif kind == 1:  # Sub: running sum per byte lane
            line = cur.copy()
            for lane in range(bpp):
                line[lane::bpp] = np.cumsum(cur[lane::bpp]) & 0xFF
        else:  # Up
            line = (cur + prev) & 0xFF
        out[y] = line
        prev = line
    return out


def _decode_png(buf: bytes) -> np.ndarray:
    pos = 8
    header = None
    palette = None
    idat = []
    ended = False
    while pos + 8 <= len(buf):
        length, kind = struct.unpack(">I4s", buf[pos:pos + 8])
        body = buf[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(buf):
            raise DecodeError("truncated chunk")
        if kind == b"IHDR":
            if length < 13:
                raise DecodeError("short header")
            header = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not idat or not ended:
        raise DecodeError("incomplete PNG")
    width, height, depth, colour, _, _, interlace = header
    if width == 0 or height == 0 or interlace != 0:
        raise DecodeError("unsupported PNG layout")
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}.get(colour)
    if channels is None or depth not in (1, 2, 4, 8, 16):
        raise DecodeError("unsupported PNG colour type")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(str(exc)) from exc
    bits = channels * depth
    stride = (width * bits + 7) // 8
    rows = _unfilter_png(raw, height, stride, max(1, bits // 8))
    if depth == 16:
        samples = rows.reshape(height, width * channels, 2)[:, :, 0]
    elif depth == 8:
        samples = rows[:, : width * channels]
    else:
        unpacked = np.unpackbits(rows, axis=1).reshape(height, -1, depth)[:, :width, :]
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
        samples = (unpacked * weights).sum(axis=2).astype(np.uint16)
        if colour == 0:
            samples = samples * (255 // ((1 << depth) - 1))
        samples = samples.astype(np.uint8)
    px = samples.reshape(height, width, channels)
    if colour == 3:
        if palette is None:
            raise DecodeError("palette missing")
        idx = px[:, :, 0]
        if idx.max(initial=0) >= len(palette):
            raise DecodeError("palette index out of range")
        return palette[idx]
    return to_rgb(px)


def _decode_bmp(buf: bytes) -> np.ndarray:
    if len(buf) < 54:
        raise DecodeError("truncated BMP header")
    offset = struct.unpack("<I", buf[10:14])[0]
    header_size = struct.unpack("<I", buf[14:18])[0]
    if header_size < 40:
        raise DecodeError("unsupported BMP header")
    width, height, planes, bpp, compression = struct.unpack("<iiHHI", buf[18:34])
    if width <= 0 or height == 0 or compression not in (0, 3) or bpp not in (8, 24, 32):
        raise DecodeError("unsupported BMP layout")
    top_down = height < 0
    height = abs(height)
    stride = ((width * bpp + 31) // 32) * 4
    end = offset + stride * height
    if end > len(buf):
        raise DecodeError("truncated BMP pixel data")
    rows = np.frombuffer(buf, dtype=np.uint8, count=stride * height, offset=offset).reshape(height, stride)
    if not top_down:
        rows = rows[::-1]
    if bpp == 8:
        colours = struct.unpack("<I", buf[46:50])[0] or 256
        table = np.frombuffer(buf, dtype=np.uint8, count=4 * colours, offset=14 + header_size).reshape(-1, 4)
        idx = rows[:, :width]
        if idx.max(initial=0) >= len(table):
            raise DecodeError("palette index out of range")
        return table[idx][:, :, 2::-1].copy()
    step = bpp // 8
    bgr = rows[:, : width * step].reshape(height, width, step)[:, :, :3]
    return bgr[:, :, ::-1].copy()


def to_rgb(px: np.ndarray) -> np.ndarray:
    """Grey is copied into three channels; alpha is dropped without blending."""
    channels = px.shape[2]
    if channels == 1:
        return np.repeat(px, 3, axis=2)
    if channels == 2:
        return np.repeat(px[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(px[:, :, :3])


def decode_rgb(buf: bytes | None) -> np.ndarray:
    """Decode bytes to an (height, width, 3) uint8 RGB array or raise DecodeError."""
    if not buf:
        raise DecodeError("empty file")
    buf = bytes(buf)
    if buf.startswith(PNG_SIGNATURE):
        return _decode_png(buf)
    if buf[:2] == b"BM":
        return _decode_bmp(buf)
    raise DecodeError("unknown image format")


@lru_cache(maxsize=256)
def resize_weights(in_size: int, out_size: int) -> np.ndarray:
    """(out_size, in_size) antialiased bilinear weights.

    With s = in / out, input pixel i feeds output pixel j with weight
    max(0, 1 - |i + 0.5 - (j + 0.5) s| / max(s, 1)); rows sum to one.
    """
    s = in_size / out_size
    support = max(s, 1.0)
    i = np.arange(in_size)[None, :] + 0.5
    centre = (np.arange(out_size)[:, None] + 0.5) * s
    w = np.clip(1.0 - np.abs(i - centre) / support, 0.0, None)
    w /= w.sum(axis=1, keepdims=True)
    return w


def _round_u8(x: np.ndarray) -> np.ndarray:
    """Round non-negative averages of bytes half up; ``x`` is overwritten."""
    x += 0.5
    return x.astype(np.uint8)


def resize_rgb(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize (h, w, 3) uint8 to (height, width, 3): horizontal pass, then vertical, each rounded.

    An enlarged pixel mixes two at most, so a matrix product may add them in any
    order.  When shrinking, the order of a sum can decide which way a half is rounded.
    The result of enlarging is a view of channel-first memory, as tensors need it.
    """
    h, w, _ = img.shape
    out = img
    if w < width:
        planes = np.ascontiguousarray(out.transpose(2, 0, 1), dtype=np.float64)
        out = _round_u8(planes.reshape(-1, w) @ resize_weights(w, width).T).reshape(3, h, width).transpose(1, 2, 0)
    elif w > width:
        out = _round_u8(np.einsum("ow,hwc->hoc", resize_weights(w, width), out.astype(np.float64)))
    if h < height:
        planes = np.ascontiguousarray(out.transpose(2, 0, 1), dtype=np.float64)
        out = _round_u8(resize_weights(h, height) @ planes).transpose(1, 2, 0)
    elif h > height:
        out = _round_u8(np.einsum("oh,hwc->owc", resize_weights(h, height), out.astype(np.float64, order="C")))
    return out


def to_tensor(img: np.ndarray) -> np.ndarray:
    """(h, w, 3) uint8 to flat channel-first float32 values in [0, 1]."""
    values = np.ascontiguousarray(img.transpose(2, 0, 1)).astype(np.float32).ravel()
    values /= np.float32(255.0)
    return values


def grid_channel_means(values: np.ndarray, height: int, width: int, grid: int = 2) -> np.ndarray:
    """Mean of each channel over each cell of a grid x grid split: channel-major, then rows, then columns."""
    t = values.reshape(3, height, width)
    ys = np.array_split(np.arange(height), grid)
    xs = np.array_split(np.arange(width), grid)
    return np.array([t[c][np.ix_(yy, xx)].mean() for c in range(3) for yy in ys for xx in xs], dtype=np.float64)
