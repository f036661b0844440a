"""Decoding, resizing and tensor conversion on hand-made images."""

import struct
import zlib

import numpy as np
import pytest

from sparkfit.functions import imaging
from sparkfit.operators import images
from sparkfit.plans import cards
from sparkfit.sources import image_files


def png_bytes(pixels: np.ndarray, colour: int, filters=None) -> bytes:
    """Encode an 8-bit image as PNG with the given per-row filter types (test helper)."""
    h, w = pixels.shape[:2]
    bpp = pixels.shape[2] if pixels.ndim == 3 else 1
    rows = pixels.reshape(h, w * bpp).astype(np.int32)
    raw = bytearray()
    prev = np.zeros(w * bpp, dtype=np.int32)
    for y in range(h):
        kind = 0 if filters is None else filters[y % len(filters)]
        cur = rows[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), cur[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if kind == 0:
            out = cur
        elif kind == 1:
            out = cur - left
        elif kind == 2:
            out = cur - prev
        elif kind == 3:
            out = cur - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            out = cur - pred
        raw.append(kind)
        raw += bytes((out & 0xFF).astype(np.uint8))
        prev = cur

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return (imaging.PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw)))
            + chunk(b"IEND", b""))


def bmp_bytes(rgb: np.ndarray) -> bytes:
    """Encode an RGB image as a bottom-up 24-bit BMP (test helper)."""
    h, w, _ = rgb.shape
    stride = (w * 3 + 3) // 4 * 4
    body = bytearray()
    for y in range(h - 1, -1, -1):
        row = rgb[y, :, ::-1].tobytes()
        body += row + b"\0" * (stride - len(row))
    header = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return b"BM" + struct.pack("<IHHI", 14 + 40 + len(body), 0, 0, 54) + header + bytes(body)


def test_grey_is_copied_and_alpha_dropped():
    grey = np.full((2, 3), 100, dtype=np.uint8)
    assert (imaging.decode_rgb(png_bytes(grey, 0)) == 100).all()
    rgba = np.tile(np.array([10, 20, 30, 40], dtype=np.uint8), (2, 2, 1))
    out = imaging.decode_rgb(png_bytes(rgba, 6))
    assert out.shape == (2, 2, 3) and (out == [10, 20, 30]).all()


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_png_filters_round_trip(filters):
    rng = np.random.default_rng(len(filters) * 7 + filters[0])
    img = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    assert (imaging.decode_rgb(png_bytes(img, 2, filters)) == img).all()


def test_filters_run_on_over_many_rows():
    img = np.random.default_rng(4).integers(0, 256, (600, 9, 3), dtype=np.uint8)
    assert (imaging.decode_rgb(png_bytes(img, 2, [4, 3, 0, 4, 1, 2])) == img).all()


def test_malformed_files_are_undecodable(spark):
    rng = np.random.default_rng(5)
    good = png_bytes(np.zeros((4, 4, 3), dtype=np.uint8), 2)
    # Made-up damage: a header chunk of four bytes, cut files, and random bytes after either signature.
    short = imaging.PNG_SIGNATURE + struct.pack(">I", 4) + b"IHDR" + b"\0" * 20
    files = [short, *[good[:i] for i in range(0, len(good) - 12, 5)], *[s + rng.bytes(n) for s in (imaging.PNG_SIGNATURE, b"BM") for n in range(0, 80, 3)]]
    df = images.decode_images(spark.createDataFrame([(f,) for f in files], "content binary"))
    assert df.where("error = 'undecodable'").count() == len(files)


def test_bmp_bottom_up_and_padding():
    img = np.arange(2 * 3 * 3, dtype=np.uint8).reshape(2, 3, 3)
    assert (imaging.decode_rgb(bmp_bytes(img)) == img).all()


def test_corrupt_truncated_and_empty_raise():
    good = png_bytes(np.zeros((4, 4, 3), dtype=np.uint8), 2)
    for bad in [b"", b"not an image", good[: len(good) // 2], bmp_bytes(np.zeros((4, 4, 3), np.uint8))[:60]]:
        with pytest.raises(imaging.DecodeError):
            imaging.decode_rgb(bad)


def test_resize_shrink_is_antialiased():
    row = np.array([[0, 70, 140, 210]], dtype=np.uint8)
    img = np.repeat(row[:, :, None], 3, axis=2)
    assert imaging.resize_rgb(img, 1, 2)[0, :, 0].tolist() == [50, 160]


def test_resize_enlarge_is_bilinear():
    img = np.repeat(np.array([[0, 200]], dtype=np.uint8)[:, :, None], 3, axis=2)
    assert imaging.resize_rgb(img, 1, 4)[0, :, 0].tolist() == [0, 50, 150, 200]


def test_resize_identity_and_weights_sum_to_one():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, size=(6, 9, 3), dtype=np.uint8)
    assert (imaging.resize_rgb(img, 6, 9) == img).all()
    for a, b in [(7, 128), (160, 128), (3, 2)]:
        assert np.allclose(imaging.resize_weights(a, b).sum(axis=1), 1.0)


def test_tensor_is_channel_first_and_scaled():
    img = np.array([[[255, 0, 51], [0, 255, 102]]], dtype=np.uint8)
    t = imaging.to_tensor(img)
    assert np.allclose(t, [1, 0, 0, 1, 0.2, 0.4])
    assert t.dtype == np.float32


def test_transform_steps_apply_in_order(spark):
    from sparkfit.operators import images

    img = np.arange(2 * 4 * 3, dtype=np.uint8).reshape(2, 4, 3)
    df = spark.createDataFrame([("a", png_bytes(img, 2)), ("b", b"junk")], "path string, content binary")
    flip = lambda a: a[:, ::-1]  # a user step: mirror left to right
    rows = images.transform_images(df, steps=[flip, images.tensor_step()]).collect()
    assert [r["path"] for r in rows] == ["a"]
    assert rows[0]["shape"] == [3, 2, 4]
    expected = (img[:, ::-1].transpose(2, 0, 1).astype(np.float32) / np.float32(255)).ravel()
    assert np.allclose(rows[0]["values"], expected)
    default = images.transform_images(df).collect()[0]
    assert default["shape"] == [3, 128, 128]


def test_a_tree_on_disk_is_loaded_by_content(spark, tmp_path):
    rng, root, expected = np.random.default_rng(3), tmp_path / "the cards", {}
    for i, (colour, channels) in enumerate([(2, 3), (0, 1), (6, 4)]):
        pixels = rng.integers(0, 256, (5, 7, channels), np.uint8)
        file = root / "train" / f"50% + {i}" / "sub folder" / "a b+c%20.jpg"  # the content is PNG all the same
        file.parent.mkdir(parents=True)
        file.write_bytes(png_bytes(pixels, colour))
        expected[str(file)] = ("train", f"50% + {i}", 5, 7, (pixels[:, :, :3] if channels > 1 else pixels.repeat(3, axis=2)).tobytes())
    (root / "train" / "ace").mkdir(parents=True)
    (root / "train" / "ace" / "empty.png").write_bytes(b"")
    (root / "train" / "ace" / "torn.bmp").write_bytes(b"BM")
    (root / "train" / "ace" / "notes.txt").write_bytes(b"no image")
    found = cards.card_folder_ingest(spark, str(root), output_dir=str(tmp_path / "out")).collect()
    assert {r.path: (r.split, r.class_name, r.height, r.width, bytes(r.data)) for r in found} == expected
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert {(r.path, r.reason) for r in bad} == {
        (str(root / "train" / "ace" / name), reason) for name, reason in (("empty.png", "empty"), ("torn.bmp", "undecodable"))}


def test_enlarged_images_need_no_null_checks_or_reordering(spark):
    big = imaging.resize_rgb(np.arange(24, dtype=np.uint8).reshape(2, 4, 3), 8, 8)
    assert big.transpose(2, 0, 1).flags.c_contiguous  # as a tensor takes it
    df = spark.createDataFrame([("a", png_bytes(big, 2))], "path string, content binary")
    assert not images.transform_images(df).schema["values"].dataType.containsNull
    whole = images.images_to_tensors(images.decode_images(df, only_decodable=True))
    assert not whole.schema["values"].dataType.containsNull
    assert np.allclose(whole.collect()[0]["values"], imaging.to_tensor(big))


def test_card_folder_gives_the_image_source_only_what_the_png_decoder_leaves(spark, tmp_path):
    folder = tmp_path / "tree" / "train" / "ace 100%"
    folder.mkdir(parents=True)
    pixels = np.arange(24, dtype=np.uint8).reshape(2, 4, 3)
    for i in range(40):
        (folder / f"{i}.png").write_bytes(png_bytes(pixels + i, 2))
    assert image_files.read_image_contents(spark, str(tmp_path / "tree")).count() == 40
    found = cards.card_folder_ingest(spark, str(tmp_path / "tree"), output_dir=str(tmp_path / "out")).collect()
    assert {r.path: r.data for r in found} == {str(folder / f"{i}.png"): (pixels + i).tobytes() for i in range(40)}
    assert not (tmp_path / "out" / "decoded_left").exists()
    (folder / "bad.PNG").write_bytes(b"made up for the test: not an image")
    assert len(cards.card_folder_ingest(spark, str(tmp_path / "tree"), output_dir=str(tmp_path / "again")).collect()) == 40
    assert spark.read.parquet(str(tmp_path / "again" / "decoded_left")).select("path").collect() == [(str(folder / "bad.PNG"),)]
