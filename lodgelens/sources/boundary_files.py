"""Tract boundaries from shapefiles, the form in which statistics offices publish them.

A layer is a ``.shp`` file with its shapes and a ``.dbf`` file of the same name
with their attributes; what stands at the same position in both belongs
together.  Published layers cover one state each, and the format keeps a file
below a few GB, so a file is the unit of work: Spark deals the files to tasks,
and a task hands on its records in slices.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.session import ship_package

_NULL_SHAPE, _POLYGON = 0, 5
_SHP_HEADER = 100  # bytes before the first shape
_SLICE_POINTS = 500_000  # points that leave the parser together
_RECORDS = ("layer string, record_no bigint, tract_geoid string, name string, land_m2 bigint, water_m2 bigint, "
            "rings array<array<struct<x:double,y:double>>>")
_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])


def polygons(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """Each shape of a ``.shp`` file: where its rings start, and all its points; ``None`` for a null shape."""
    at = _SHP_HEADER
    while at < len(content):
        number, words = struct.unpack_from(">2i", content, at)
        at += 8
        kind, = struct.unpack_from("<i", content, at)
        if kind == _NULL_SHAPE:
            yield None
        elif kind == _POLYGON:
            rings, points = struct.unpack_from("<2i", content, at + 36)  # after the kind and a bounding box
            starts = np.frombuffer(content, "<i4", rings, at + 44)
            yield starts, np.frombuffer(content, "<f8", 2 * points, at + 44 + 4 * rings).reshape(-1, 2)
        else:
            raise ValueError(f"record {number} has shape type {kind}; boundaries must be polygons (5) or null shapes (0)")
        at += 2 * words


def attributes(content: bytes, encoding: str = "utf-8") -> Iterator[dict[str, str] | None]:
    """Each record of a ``.dbf`` file as texts by column, without trailing spaces; ``None`` if marked deleted."""
    records, header, size = struct.unpack_from("<IHH", content, 4)
    columns, start = [], 1  # the first byte of a record marks deleted ones
    for at in range(32, header - 1, 32):
        if content[at] == 0x0D:
            break
        name = content[at:at + 11].split(b"\0")[0].decode("ascii").upper()
        columns.append((name, start, start + content[at + 16]))
        start = columns[-1][2]
    for at in range(header, header + records * size, size):
        record = content[at:at + size]
        if len(record) < size:
            raise ValueError("the attribute file ends within a record")
        yield None if record[:1] == b"*" else {
            name: record[a:b].decode(encoding).rstrip(" \0") for name, a, b in columns}


def _whole_number(text: str) -> int | None:
    text = text.strip()
    return int(text.split(".")[0]) if text.strip("*") else None  # stars stand for a number too long for its column


def _ring_arrays(shapes: list[tuple[np.ndarray, np.ndarray] | None]) -> pa.Array:
    """Shapes as lists of rings of points, without a Python object for each point."""
    found = [s for s in shapes if s is not None]
    points = np.concatenate([p for _, p in found]) if found else np.empty((0, 2))
    before = np.cumsum([0] + [len(p) for _, p in found])
    ring_ends = np.concatenate([*[starts + first for (starts, _), first in zip(found, before)], before[-1:]])
    xy = pa.StructArray.from_arrays([pa.array(points[:, 0]), pa.array(points[:, 1])], fields=list(_POINT))
    rings = pa.ListArray.from_arrays(pa.array(ring_ends, pa.int32()), xy)
    ends = np.cumsum([0] + [0 if s is None else len(s[0]) for s in shapes])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rings, mask=pa.array([s is None for s in shapes]))


def _slices(layer: str, shapes: bytes, table: bytes) -> Iterator[pa.RecordBatch]:
    rows, found, points = [], [], 0

    def batch() -> pa.RecordBatch:
        numbers, geoids, names, land, water = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([layer] * len(rows)), pa.array(numbers, pa.int64()), pa.array(geoids, pa.string()),
             pa.array(names, pa.string()), pa.array(land, pa.int64()), pa.array(water, pa.int64()), _ring_arrays(found)],
            ["layer", "record_no", "tract_geoid", "name", "land_m2", "water_m2", "rings"])

    for number, (shape, values) in enumerate(zip(polygons(shapes), attributes(table), strict=True)):
        if values is None:
            continue
        rows.append((number, values["GEOID"], values["NAME"], _whole_number(values["ALAND"]), _whole_number(values["AWATER"])))
        found.append(shape)
        points += 0 if shape is None else len(shape[1])
        if points >= _SLICE_POINTS:
            yield batch()
            rows, found, points = [], [], 0
    if rows:
        yield batch()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for layer, shapes, table in zip(*(batch.column(c) for c in ("layer", "shapes", "attributes"))):
            layer = layer.as_py()
            if not (shapes.is_valid and table.is_valid):
                raise ValueError(f"layer {layer} needs both a .shp and a .dbf file")
            try:
                yield from _slices(layer, shapes.as_py(), table.as_py())
            except (ValueError, KeyError, struct.error) as error:
                raise ValueError(f"layer {layer} cannot be read: {error!r}") from error


def read_boundary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the shapefiles in ``folder``, with its rings and attributes.

    ``layer`` is the file's name without its ending and ``record_no`` the
    position in the file, from 0.  Null shapes have NULL rings; records marked
    deleted are left out.  A shape that is no polygon, a missing file of a
    pair, and files of different length end the job with an error.
    """
    ship_package(spark)
    # Python gets few files at a time, as they are whole rows.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,dbf,SHP,DBF}").load(folder)
             .select(F.regexp_extract("path", r"^(.*)\.[^.]+$", 1).alias("stem"),
                     F.lower(F.right("path", F.lit(3))).alias("ending"), "content"))
    pairs = [files.filter(F.col("ending") == ending).select("stem", F.col("content").alias(name))
             for ending, name in (("shp", "shapes"), ("dbf", "attributes"))]
    layers = pairs[0].join(pairs[1], "stem", "full").select(
        F.substring_index("stem", "/", -1).alias("layer"), "shapes", "attributes")
    return layers.mapInArrow(_parse, _RECORDS)


def as_tract_shapes(records: DataFrame) -> DataFrame:
    """Records of boundary files in the layout that silver is built from; the year ends the layer's name."""
    return records.select(
        "layer", F.right("layer", F.lit(4)).try_cast("int").alias("vintage"), "record_no", F.col("tract_geoid").alias("GEOID"),
        F.col("name").alias("NAME"), F.col("land_m2").alias("ALAND"), F.col("water_m2").alias("AWATER"), "rings")
