"""Planar polygon area and area-weighted centroid with built-in array functions.

A geometry is a list of parts; each part is a list of closed rings of
``struct<x, y>`` vertices.  The first ring of a part is its outline and any
further rings are holes.  Coordinates are projected metres in the millions,
so every vertex is shifted by the geometry's first vertex before the
shoelace sums to keep the products small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RING_SUMS = """
aggregate(
  if(size(r.ring) >= 2, sequence(0, size(r.ring) - 2), array()),
  named_struct('a', 0D, 'sx', 0D, 'sy', 0D),
  (acc, i) -> named_struct(
    'a',  acc.a  + ((r.ring[i].x - {x0}) * (r.ring[i + 1].y - {y0}) - (r.ring[i + 1].x - {x0}) * (r.ring[i].y - {y0})),
    'sx', acc.sx + ((r.ring[i].x - {x0}) + (r.ring[i + 1].x - {x0}))
                   * ((r.ring[i].x - {x0}) * (r.ring[i + 1].y - {y0}) - (r.ring[i + 1].x - {x0}) * (r.ring[i].y - {y0})),
    'sy', acc.sy + ((r.ring[i].y - {y0}) + (r.ring[i + 1].y - {y0}))
                   * ((r.ring[i].x - {x0}) * (r.ring[i + 1].y - {y0}) - (r.ring[i + 1].x - {x0}) * (r.ring[i].y - {y0}))))
"""

_MOMENTS = """
aggregate(
  transform(
    flatten(transform(coalesce({g}, array()),
      part -> transform(part, (ring, k) -> named_struct('s', if(k = 0, 1D, -1D), 'ring', ring)))),
    r -> named_struct('s', r.s, 'm', {ring_sums})),
  named_struct('area', 0D, 'mx', 0D, 'my', 0D),
  (acc, q) -> named_struct(
    'area', acc.area + q.s * abs(q.m.a) / 2,
    'mx', acc.mx + q.s * signum(q.m.a) * q.m.sx / 6,
    'my', acc.my + q.s * signum(q.m.a) * q.m.sy / 6))
"""


def _moments(geometry: str) -> Column:
    x0 = f"coalesce(try_element_at(try_element_at(try_element_at({geometry}, 1), 1), 1).x, 0D)"
    y0 = f"coalesce(try_element_at(try_element_at(try_element_at({geometry}, 1), 1), 1).y, 0D)"
    ring_sums = _RING_SUMS.format(x0=x0, y0=y0)
    return F.expr(_MOMENTS.format(g=geometry, ring_sums=ring_sums)), F.expr(x0), F.expr(y0)


def area_and_centroid(geometry: str = "geometry") -> dict[str, Column]:
    """Columns ``area``, ``centroid_x`` and ``centroid_y`` of a geometry column.

    Outline areas add and hole areas subtract, each by absolute value.  All
    three are null for an empty geometry or a zero total area.
    """
    moments, x0, y0 = _moments(geometry)
    area = moments.getField("area")
    ok = area != 0
    return {
        "area": F.when(ok, area),
        "centroid_x": F.when(ok, moments.getField("mx") / area + x0),
        "centroid_y": F.when(ok, moments.getField("my") / area + y0),
    }
