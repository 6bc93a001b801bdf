"""Intake of image files that the test makes itself."""

import struct
import zlib
from datetime import datetime, timezone

from gavel.operators.images import image_manifest


def png(width, height):
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    rows = zlib.compress((b"\0" + b"\x80" * width) * height)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)) + chunk(b"IDAT", rows) + chunk(b"IEND", b"")


def jpeg(width, height):
    frame = struct.pack(">BHHB", 8, height, width, 1) + b"\1\x11\0"
    part = lambda mark, body: b"\xff" + bytes([mark]) + struct.pack(">H", len(body) + 2) + body
    return b"\xff\xd8" + part(0xE0, b"JFIF\0") + part(0xC0, frame) + part(0xDA, b"\1\1\0\0\x3f\0") + b"\x12\x34" + b"\xff\xd9"


def test_manifest(spark):
    whole = png(2048, 1001)
    files = {
        "a b.PNG": whole, "x.y.jpeg": jpeg(800, 600), "misnamed.jpg": png(10, 20), "cut.png": whole[:-30], "cut.jpg": jpeg(8, 6)[:-2],
        "page.jpg": b"<html>not found</html>", "empty.png": b"", "none.png": None, "photo.gif": jpeg(8, 6), "photo": png(1, 1), "thin.png": png(5000, 1),
        "flipped.png": whole[:60] + b"\0\0" + whole[62:],
    }
    time = datetime(2026, 11, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(i, n, time, d) for i, (n, d) in enumerate(files.items())], "file_id long, file_name string, uploaded_at timestamp, content binary")
    found = {r["file_name"]: tuple(r)[3:] for r in image_manifest(rows).collect()}
    at = int(time.timestamp())
    assert found == {
        "a b.PNG": (None, "PNG", 2048, 1001, 1024, 501, f"{at}_a-b.jpg"), "x.y.jpeg": (None, "JPEG", 800, 600, 800, 600, f"{at}_x.y.jpg"),
        "misnamed.jpg": (None, "PNG", 10, 20, 10, 20, f"{at}_misnamed.jpg"), "thin.png": (None, "PNG", 5000, 1, 1024, 1, f"{at}_thin.jpg"),
        **{n: ("DAMAGED", k, None, None, None, None, None) for n, k in (("cut.png", "PNG"), ("cut.jpg", "JPEG"), ("flipped.png", "PNG"))},
        **{n: ("NOT_AN_IMAGE", None, None, None, None, None, None) for n in ("page.jpg", "empty.png", "none.png")},
        **{n: ("EXTENSION", None, None, None, None, None, None) for n in ("photo.gif", "photo")}}
