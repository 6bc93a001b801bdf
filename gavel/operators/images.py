"""Intake of uploaded images: which files are taken, what they hold, and the size and name they get.

A file is taken by its extension and read by its content, so a PNG named .jpg is
a PNG. Damaged files are those whose data is cut short or doesn't match its own
checksums and sizes; a JPEG's picture data is not decoded, only followed to its end.
"""

from __future__ import annotations

import struct
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WIDTH = 1024
ACCEPTED = r"(?i)\.(jpe?g|png)$"
PNG_MARK, JPEG_MARK = b"\x89PNG\r\n\x1a\n", b"\xff\xd8"
#: Samples a pixel by PNG colour type.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: JPEG frame headers: C0 to CF without the three that mean something else.
JPEG_FRAMES = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}


def png_size(data: bytes) -> tuple[int, int] | None:
    """Width and height of a whole PNG file, else None."""
    at, size, expected, unpacked = len(PNG_MARK), None, 0, 0
    picture = zlib.decompressobj()
    while at + 12 <= len(data):
        length, kind = struct.unpack_from(">I4s", data, at)
        body = data[at + 8:at + 8 + length]
        if len(data) < at + 12 + length or zlib.crc32(kind + body) != struct.unpack_from(">I", data, at + 8 + length)[0]:
            return None
        if kind == b"IHDR":
            width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", body)
            size = width, height
            expected = height * (1 + (width * depth * PNG_SAMPLES.get(colour, 1) + 7) // 8) if not interlaced else 1
        elif kind == b"IDAT":
            while body:
                unpacked += len(picture.decompress(body, 1 << 20))
                body = picture.unconsumed_tail
        elif kind == b"IEND":
            return size if size and all(size) and unpacked >= expected else None
        at += 12 + length
    return None


def jpeg_size(data: bytes) -> tuple[int, int] | None:
    """Width and height of a JPEG file that has its end mark, else None."""
    at, size = 2, None
    while at + 4 <= len(data) and data[at] == 0xFF:
        mark, length = data[at + 1], int.from_bytes(data[at + 2:at + 4])
        if mark in JPEG_FRAMES:
            height, width = struct.unpack_from(">HH", data, at + 5)
            size = width, height
        if mark == 0xDA:  # picture data follows
            return size if size and all(size) and data.find(b"\xff\xd9", at + 2 + length) >= 0 else None
        at += 2 + length
    return None


def picture(data: bytes | None) -> tuple[str | None, int | None, int | None]:
    """Format, width and height; without a size the file is damaged, without a format no image at all."""
    for name, mark, measure in (("PNG", PNG_MARK, png_size), ("JPEG", JPEG_MARK, jpeg_size)):
        if data and data.startswith(mark):
            try:
                return name, *(measure(data) or (None, None))
            except (struct.error, zlib.error):
                return name, None, None
    return None, None, None


def read_pictures(content: Column) -> Column:
    @F.arrow_udf("struct<format: string, width: int, height: int>")
    def read(files: pa.Array) -> pa.Array:
        rows = [picture(f.as_py()) for f in files]
        kinds = {"format": pa.string(), "width": pa.int32(), "height": pa.int32()}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    return read(content)


def image_manifest(files: DataFrame) -> DataFrame:
    """One row for each uploaded file: whether it is taken, why not, its real format and size, and the target's size and name.

    Wider images than 1024 pixels shrink to that and keep their proportions. Targets are JPEG files named after the time of
    the upload and the file, with hyphens for spaces."""
    named = files.withColumn("accepted", F.coalesce(F.col("file_name").rlike(ACCEPTED), F.lit(False)))
    read = named.withColumn("p", read_pictures(F.when(F.col("accepted"), F.col("content")))).select(
        "file_id", "file_name", "uploaded_at", "accepted", "p.*")
    reason = F.when(~F.col("accepted"), "EXTENSION").when(F.col("format").isNull(), "NOT_AN_IMAGE").when(F.col("width").isNull(), "DAMAGED")
    taken, wide = reason.isNull(), F.col("width") > MAX_WIDTH
    height = F.when(wide, F.greatest(F.floor(MAX_WIDTH * F.col("height") / F.col("width") + 0.5), F.lit(1))).otherwise(F.col("height"))
    stem = F.regexp_replace(F.regexp_replace("file_name", ACCEPTED, ""), " ", "-")
    return read.select(
        "file_id", "file_name", taken.alias("taken"), reason.alias("reason"), "format", "width", "height",
        F.when(taken, F.least("width", F.lit(MAX_WIDTH))).alias("target_width"), F.when(taken, height.cast("int")).alias("target_height"),
        F.when(taken, F.concat(F.unix_seconds("uploaded_at").cast("string"), F.lit("_"), stem, F.lit(".jpg"))).alias("target_name"))
