"""Helpers for building minimal shapefiles (.shp and .dbf) in tests."""

import struct

from tests.shapes import rectangle


def outer_ring(*bounds):
    return inner_ring(*bounds)[::-1]


def inner_ring(*bounds):
    ring = rectangle(*bounds)
    return [*ring, ring[0]]


def shp(*shapes) -> bytes:
    body = b""
    for record_number, rings in enumerate(shapes, start=1):
        content = struct.pack("<i", 0)
        if rings:
            coords = [value for ring in rings for point in ring for value in point]
            part_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
            content = struct.pack(
                f"<i32x2i{len(rings)}i{len(coords)}d",
                5,
                len(rings),
                len(coords) // 2,
                *part_offsets,
                *coords,
            )
        body += struct.pack(">2i", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )


def dbf(field_widths: dict[str, int], *records: tuple, deleted=()) -> bytes:
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(field_widths),
        1 + sum(field_widths.values()),
    )
    header += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in field_widths.items()
    )
    rows = (
        (b"*" if index in deleted else b" ")
        + b"".join(
            text.encode().ljust(width)
            for text, width in zip(record, field_widths.values())
        )
        for index, record in enumerate(records)
    )
    return header + b"\r" + b"".join(rows) + b"\x1a"
