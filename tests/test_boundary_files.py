"""Shapefiles written byte by byte, and what the reader makes of them."""

import struct

import pytest

from lodgelens.plans.silver import manifest_tract_cells
from lodgelens.sources.boundary_files import as_tract_shapes, read_boundary_files

SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
HOLE = [(0.25, 0.25), (0.5, 0.25), (0.5, 0.5), (0.25, 0.25)]


def polygon(*rings, kind=5):
    points = [xy for ring in rings for xy in ring]
    starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
    return struct.pack(f"<i4d2i{len(rings)}i{2 * len(points)}d", kind, 0, 0, 1, 1, len(rings), len(points), *starts,
                       *[v for xy in points for v in xy])


NULL = struct.pack("<i", 0)


def write_layer(folder, name, shapes, records, columns=(("NAME", 8), ("AWATER", 6), ("GEOID", 11), ("ALAND", 6))):
    """``records`` are texts by column, after the mark of deleted ones."""
    bodies = b"".join(struct.pack(">2i", i + 1, len(s) // 2) + s for i, s in enumerate(shapes))
    (folder / f"{name}.shp").write_bytes(bytes(100) + bodies)
    fields = b"".join(c.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([n]) + bytes(15) for c, n in columns)
    rows = b"".join(mark + b"".join(r[c].encode().ljust(n) for c, n in columns) for mark, r in records)
    sizes = struct.pack("<4xIHH20x", len(records), 33 + len(fields), 1 + sum(n for _, n in columns))
    (folder / f"{name}.dbf").write_bytes(sizes + fields + b"\r" + rows + b"\x1a")


def record(geoid, mark=b" ", **other):
    return mark, {"GEOID": geoid, "NAME": "7.01", "ALAND": "  1200", "AWATER": "", **other}


def test_records_by_position(spark, tmp_path):
    write_layer(tmp_path, "tracts_a_2025", [polygon(SQUARE, HOLE), NULL, polygon(HOLE), polygon(SQUARE)],
                [record("01001020100"), record("01001020200", NAME="Ä"), record("01001020300", b"*"),
                 record("01001020400", AWATER="******")])
    write_layer(tmp_path, "tracts_empty_2025", [], [])
    rows = read_boundary_files(spark, str(tmp_path)).orderBy("record_no").collect()
    rings = [r.rings and [[tuple(p) for p in ring] for ring in r.rings] for r in rows]
    assert [tuple(r)[:6] for r in rows] == [
        ("tracts_a_2025", 0, "01001020100", "7.01", 1200, None), ("tracts_a_2025", 1, "01001020200", "Ä", 1200, None),
        ("tracts_a_2025", 3, "01001020400", "7.01", 1200, None)]
    assert rings == [[SQUARE, HOLE], None, [SQUARE]]


def test_silver_takes_boundaries_from_files(spark, tmp_path):
    write_layer(tmp_path, "tracts_a_2025", [polygon(SQUARE), NULL], [record("01001020100"), record("01001020200")])
    shapes = as_tract_shapes(read_boundary_files(spark, str(tmp_path)))
    manifest = spark.sql("SELECT 'a' city, DATE'2025-06-01' snapshot_date, 'tracts_a_2025' tract_layer, 2025 tract_vintage")
    assert [r.tract_geoid for r in manifest_tract_cells(shapes, manifest).select("tract_geoid").distinct().collect()] == ["01001020100"]


@pytest.mark.parametrize("shapes, records, message", [
    ([polygon(SQUARE, kind=3)], [record("1")], "shape type 3"),
    ([polygon(SQUARE), NULL], [record("1")], "cannot be read"),
])
def test_unusable_files_end_with_an_error(spark, tmp_path, shapes, records, message):
    write_layer(tmp_path, "lines", shapes, records)
    with pytest.raises(Exception, match=message):
        read_boundary_files(spark, str(tmp_path)).collect()


def test_missing_attributes_end_with_an_error(spark, tmp_path):
    write_layer(tmp_path, "alone", [NULL], [record("1")])
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "alone.shp").write_bytes((tmp_path / "alone.shp").read_bytes())
    with pytest.raises(Exception, match="needs both"):
        read_boundary_files(spark, str(tmp_path / "other")).collect()
