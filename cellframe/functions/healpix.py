"""HEALPix nested-scheme geometry as native Spark column expressions.

Everything is integer bit arithmetic plus a few trigonometric calls, so the
expressions stay inside whole-stage code generation: no Python runs per row.
Formulas follow Gorski et al. 2005 (ApJ 622:759), nested ordering, with
``nside = 2**zoom`` and ``12 * 4**zoom`` cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrInt = Column | int

# Chunk length along cells from zoom 8 upwards (4**9 cells).
LARGE_BLOCK_CELLS = 4 ** 9

# Deepest zoom that ring numbers cover.
MOST_ZOOM = 14


def _col(value: ColumnOrInt) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _long(value: ColumnOrInt) -> Column:
    return _col(value).cast("long")


def shl(value: Column, bits: ColumnOrInt) -> Column:
    """``value << bits`` where ``bits`` may be a column."""
    return F.call_function("shiftleft", value, _col(bits).cast("int"))


def shr(value: Column, bits: ColumnOrInt) -> Column:
    """``value >> bits`` (arithmetic) where ``bits`` may be a column."""
    return F.call_function("shiftright", value, _col(bits).cast("int"))


def nside(zoom: ColumnOrInt) -> Column:
    """``2**zoom`` as a long."""
    return shl(F.lit(1).cast("long"), _col(zoom).cast("int"))


def npix(zoom: ColumnOrInt) -> Column:
    """Number of cells at a zoom: ``12 * 4**zoom``."""
    return F.lit(12).cast("long") * shl(F.lit(1).cast("long"), _col(zoom).cast("int") * 2)


def block_cells(zoom: ColumnOrInt) -> Column:
    """Cells per storage chunk: ``12 * 4**zoom`` below zoom 8, ``4**9`` from zoom 8 on."""
    return F.when(_col(zoom) < 8, npix(zoom)).otherwise(F.lit(LARGE_BLOCK_CELLS).cast("long"))


def valid_cell(cell: Column, zoom: ColumnOrInt) -> Column:
    """True when ``0 <= cell < 12 * 4**zoom``."""
    return (cell >= 0) & (cell < npix(zoom))


def edge_neighbours(cell: Column, zoom: ColumnOrInt) -> Column:
    """The four cells that share an edge with ``cell``: north-east, north-west, south-west and south-east.

    A cell's number within its base cell interleaves x (north-east) and y (north-west) bits, so a step along one axis is
    an addition that skips the other's bits.  Steps over the rim lead to another base cell, around a pole with x and y
    swapped.
    """
    size = shl(F.lit(1).cast("long"), _col(zoom).cast("int") * 2)
    inside = size - 1
    xs, ys = (inside.bitwiseAND(F.lit(mask).cast("long")) for mask in (0x5555555555555555, 0x2AAAAAAAAAAAAAAA))
    base, at = shr(cell, _col(zoom).cast("int") * 2), cell.bitwiseAND(inside)
    x, y, k = at.bitwiseAND(xs), at.bitwiseAND(ys), base % 4
    north, south, after, before = base < 4, base >= 8, (k + 1) % 4, (k + 3) % 4
    x_as_y, y_as_x = shl(x, 1), shr(y, 1)

    def step(rim: Column, near: Column, at_north: tuple, between: tuple, at_south: tuple) -> Column:
        over = [to * size + place for to, place in (at_north, between, at_south)]
        return F.when(~rim, base * size + near).when(north, over[0]).when(south, over[2]).otherwise(over[1])

    return F.array(
        step(x == xs, (x.bitwiseOR(ys) + 1).bitwiseAND(xs) + y, (after, y_as_x + ys), (k, y), (after + 4, y)),
        step(y == ys, (y.bitwiseOR(xs) + 1).bitwiseAND(ys) + x, (before, x_as_y + xs), (before, x), (k + 4, x)),
        step(x == 0, (x - 1).bitwiseAND(xs) + y, (k + 4, y + xs), (before + 8, y + xs), (before + 8, y_as_x)),
        step(y == 0, (y - 1).bitwiseAND(ys) + x, (after + 4, x + ys), (k + 8, x + ys), (after + 8, x_as_y)))


def _compact_bits(v: Column) -> Column:
    """Keep the even bits of ``v`` and pack them together (Morton decode)."""
    v = v.bitwiseAND(F.lit(0x5555555555555555).cast("long"))
    for shift, mask in ((1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F),
                        (4, 0x00FF00FF00FF00FF), (8, 0x0000FFFF0000FFFF),
                        (16, 0x00000000FFFFFFFF)):
        v = v.bitwiseOR(shr(v, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return v


def cell_centre(cell: Column, zoom: ColumnOrInt) -> tuple[Column, Column]:
    """Centre ``(lon, lat)`` in degrees of nested cell ``cell``; lon lies in [0, 360)."""
    zoom_i = _col(zoom).cast("int")
    n = nside(zoom_i)
    c = _long(cell)
    face = shr(c, zoom_i * 2)
    p = c.bitwiseAND(shl(F.lit(1).cast("long"), zoom_i * 2) - 1)
    x = _compact_bits(p)
    y = _compact_bits(shr(p, 1))
    face_row = shr(face, 2)
    face_col = face.bitwiseAND(F.lit(3).cast("long"))
    ring = (face_row + 2) * n - x - y - 1
    m = F.least(ring, n, 4 * n - ring)
    nd = n.cast("double")
    md = m.cast("double")
    z = (F.when(ring < n, 1.0 - md * md / (3.0 * nd * nd))
         .when(ring > 3 * n, md * md / (3.0 * nd * nd) - 1.0)
         .otherwise(2.0 * (2 * n - ring).cast("double") / (3.0 * nd)))
    k = 2 * face_col + F.when(face_row == 1, F.lit(0)).otherwise(F.lit(1))
    lon = F.lit(45.0) * F.pmod(k * m + x - y, 8 * m).cast("double") / md
    lat = F.degrees(F.asin(z))
    return lon, lat


def cell_ring(cell: Column, zoom: ColumnOrInt) -> Column:
    """Ring of equal latitude that holds the centre of a nested cell, counted from 1 in the north."""
    steps = _col(zoom).cast("int")
    bit = lambda i: shr(_long(cell), i).bitwiseAND(F.lit(1).cast("long"))
    # x + y inside the face: the digits of the cell number in base 4, each adding its two bits.
    across = sum((F.when(steps > i, shl(bit(2 * i) + bit(2 * i + 1), i)).otherwise(F.lit(0)) for i in range(MOST_ZOOM)), F.lit(0))
    face_row = shr(_long(cell), steps * 2 + 2)
    return ((face_row + 2) * nside(steps) - across - 1).cast("int")


def ring_latitude(ring: Column, zoom: ColumnOrInt) -> Column:
    """Latitude in degrees of a ring."""
    n = nside(zoom).cast("double")
    from_pole = F.least(ring, 4 * n - ring)
    cap = 1.0 - from_pole * from_pole / (3.0 * n * n)
    return F.degrees(F.asin(F.when(ring < n, cap).when(ring > 3 * n, -cap).otherwise(2.0 * (2 * n - ring) / (3.0 * n))))


def zoom_of_nside(nside_col: Column) -> Column:
    """``log2(nside)`` for a power of two, exactly: the bit count of ``nside - 1``."""
    return F.bit_count(nside_col.cast("long") - 1).cast("int")


# DuckDB text forms of the same formulas, used by reference SQL checks.

def _sql_compact(v: str) -> str:
    v = f"(({v}) & 6148914691236517205)"
    for shift, mask in ((1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F),
                        (4, 0x00FF00FF00FF00FF), (8, 0x0000FFFF0000FFFF),
                        (16, 0x00000000FFFFFFFF)):
        v = f"(({v} | ({v} >> {shift})) & {mask})"
    return v


def _sql_spread(v: str) -> str:
    v = f"(({v}) & 4294967295)"
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF),
                        (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                        (1, 0x5555555555555555)):
        v = f"(({v} | ({v} << {shift})) & {mask})"
    return v


def sql_cell_centre(cell: str, zoom: str) -> tuple[str, str]:
    """DuckDB expressions ``(lon, lat)`` for the centre of nested cell ``cell``."""
    n = f"(1::BIGINT << ({zoom}))"
    p = f"(({cell})::BIGINT & ((1::BIGINT << (2 * ({zoom}))) - 1))"
    face = f"(({cell})::BIGINT >> (2 * ({zoom})))"
    x = _sql_compact(p)
    y = _sql_compact(f"({p} >> 1)")
    ring = f"((({face} >> 2) + 2) * {n} - {x} - {y} - 1)"
    m = f"least({ring}, {n}, 4 * {n} - {ring})"
    z = (f"(CASE WHEN {ring} < {n} THEN 1.0 - {m}::DOUBLE * {m} / (3.0 * {n} * {n}) "
         f"WHEN {ring} > 3 * {n} THEN {m}::DOUBLE * {m} / (3.0 * {n} * {n}) - 1.0 "
         f"ELSE 2.0 * (2 * {n} - {ring}) / (3.0 * {n}) END)")
    k = f"(2 * ({face} & 3) + CASE WHEN ({face} >> 2) = 1 THEN 0 ELSE 1 END)"
    num = f"({k} * {m} + {x} - {y})"
    lon = f"(45.0 * ((({num}) % (8 * {m}) + 8 * {m}) % (8 * {m}))::DOUBLE / {m})"
    lat = f"degrees(asin({z}))"
    return lon, lat


def sql_lonlat_to_cell(lon: str, lat: str, zoom: str) -> str:
    """DuckDB expression for the nested cell containing ``(lon, lat)`` in degrees."""
    n = f"(1::BIGINT << ({zoom}))"
    s = f"sin(radians({lat}))"
    t = f"(((({lon})::DOUBLE % 360.0) + 360.0) % 360.0 / 90.0)"
    a = f"floor({n} * (0.5 + {t} - 0.75 * {s}))::BIGINT"
    b = f"floor({n} * (0.5 + {t} + 0.75 * {s}))::BIGINT"
    fa = f"({a} >> ({zoom}))"
    fb = f"({b} >> ({zoom}))"
    f_eq = f"(CASE WHEN {fa} = {fb} THEN {fa} | 4 WHEN {fa} < {fb} THEN {fa} ELSE {fb} + 8 END)"
    x_eq = f"({b} & ({n} - 1))"
    y_eq = f"({n} - 1 - ({a} & ({n} - 1)))"
    q = f"least(floor({t})::BIGINT, 3)"
    u = f"({t} - {q})"
    h = f"({n} * sqrt(3.0 * (1.0 - abs({s}))))"
    pa = f"least(floor({u} * {h})::BIGINT, {n} - 1)"
    pb = f"least(floor((1.0 - {u}) * {h})::BIGINT, {n} - 1)"
    eq = f"(abs({s}) <= 2.0 / 3.0)"
    north = f"({s} > 0)"
    f = f"(CASE WHEN {eq} THEN {f_eq} WHEN {north} THEN {q} ELSE {q} + 8 END)"
    x = f"(CASE WHEN {eq} THEN {x_eq} WHEN {north} THEN {n} - 1 - {pb} ELSE {pa} END)"
    y = f"(CASE WHEN {eq} THEN {y_eq} WHEN {north} THEN {n} - 1 - {pa} ELSE {pb} END)"
    return f"(({f} << (2 * ({zoom}))) + ({_sql_spread(x)} | ({_sql_spread(y)} << 1)))"


_COMPACT_STEPS = ((1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F), (4, 0x00FF00FF00FF00FF),
                  (8, 0x0000FFFF0000FFFF), (16, 0x00000000FFFFFFFF))
_SPREAD_STEPS = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                 (2, 0x3333333333333333), (1, 0x5555555555555555))


def _with_compact(df: DataFrame, src: Column, out: str) -> DataFrame:
    """Add ``out`` = even bits of ``src`` packed, one projection per step (small generated code)."""
    df = df.withColumn(out, src.bitwiseAND(F.lit(0x5555555555555555).cast("long")))
    for shift, mask in _COMPACT_STEPS:
        v = F.col(out)
        df = df.withColumn(out, v.bitwiseOR(shr(v, shift)).bitwiseAND(F.lit(mask).cast("long")))
    return df


def _with_spread(df: DataFrame, src: Column, out: str) -> DataFrame:
    """Add ``out`` = low 32 bits of ``src`` spread onto even positions, one step per projection."""
    df = df.withColumn(out, src.bitwiseAND(F.lit(0x00000000FFFFFFFF).cast("long")))
    for shift, mask in _SPREAD_STEPS:
        v = F.col(out)
        df = df.withColumn(out, v.bitwiseOR(shl(v, shift)).bitwiseAND(F.lit(mask).cast("long")))
    return df


def with_cell_centre(df: DataFrame, cell: str, zoom: ColumnOrInt,
                     lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add centre ``lon`` (in [0, 360)) and ``lat`` columns for nested cell ``cell``.

    The same arithmetic as :func:`cell_centre`, staged through intermediate
    columns so each shared term (bit-decoded x and y, ring, ring width) is
    computed once per row and the expression tree stays small.
    """
    z = _col(zoom).cast("int")
    c = F.col(cell).cast("long")
    df = df.withColumns({
        "_hz": z,
        "_hp": c.bitwiseAND(shl(F.lit(1).cast("long"), z * 2) - 1),
        "_hf": shr(c, z * 2),
    })
    df = df.withColumns({
        "_hn": shl(F.lit(1).cast("long"), F.col("_hz")),
        "_hr0": shr(F.col("_hf"), 2),
        "_hc0": F.col("_hf").bitwiseAND(F.lit(3).cast("long")),
    })
    df = _with_compact(df, F.col("_hp"), "_hx")
    df = _with_compact(df, shr(F.col("_hp"), 1), "_hy")
    df = df.withColumn("_hring", (F.col("_hr0") + 2) * F.col("_hn") - F.col("_hx") - F.col("_hy") - 1)
    n, ring = F.col("_hn"), F.col("_hring")
    df = df.withColumn("_hm", F.least(ring, n, 4 * n - ring))
    m = F.col("_hm")
    nd, md = n.cast("double"), m.cast("double")
    z_expr = (F.when(ring < n, 1.0 - md * md / (3.0 * nd * nd))
              .when(ring > 3 * n, md * md / (3.0 * nd * nd) - 1.0)
              .otherwise(2.0 * (2 * n - ring).cast("double") / (3.0 * nd)))
    k = 2 * F.col("_hc0") + F.when(F.col("_hr0") == 1, F.lit(0)).otherwise(F.lit(1))
    df = df.withColumns({
        lon: F.lit(45.0) * F.pmod(k * m + F.col("_hx") - F.col("_hy"), 8 * m).cast("double") / md,
        lat: F.degrees(F.asin(z_expr)),
    })
    return df.drop("_hz", "_hp", "_hf", "_hn", "_hx", "_hy", "_hr0", "_hc0", "_hring", "_hm")


def with_point_cell(df: DataFrame, lon: Column, lat: Column, zoom: ColumnOrInt,
                    out: str = "cell") -> DataFrame:
    """Add ``out``: the nested cell containing ``(lon, lat)`` in degrees, staged like above."""
    df = df.withColumns({
        "_pz": _col(zoom).cast("int"),
        "_ps": F.sin(F.radians(lat.cast("double"))),
        "_pt": F.pmod(lon.cast("double"), F.lit(360.0)) / 90.0,
    })
    z = F.col("_pz")
    df = df.withColumn("_pn", shl(F.lit(1).cast("long"), z))
    n, s, t = F.col("_pn"), F.col("_ps"), F.col("_pt")
    nd = n.cast("double")
    df = df.withColumns({
        "_pa": F.floor(nd * (0.5 + t - 0.75 * s)).cast("long"),
        "_pb": F.floor(nd * (0.5 + t + 0.75 * s)).cast("long"),
        "_pq": F.least(F.floor(t).cast("long"), F.lit(3).cast("long")),
        "_ph": nd * F.sqrt(3.0 * (1.0 - F.abs(s))),
    })
    a, b, q, h = F.col("_pa"), F.col("_pb"), F.col("_pq"), F.col("_ph")
    u = t - q.cast("double")
    df = df.withColumns({
        "_pfa": shr(a, z), "_pfb": shr(b, z),
        "_ppa": F.least(F.floor(u * h).cast("long"), n - 1),
        "_ppb": F.least(F.floor((1.0 - u) * h).cast("long"), n - 1),
    })
    fa, fb, pa, pb = F.col("_pfa"), F.col("_pfb"), F.col("_ppa"), F.col("_ppb")
    equatorial = F.abs(s) <= F.lit(2.0 / 3.0)
    north = s > 0
    f_eq = (F.when(fa == fb, fa.bitwiseOR(F.lit(4).cast("long"))).when(fa < fb, fa).otherwise(fb + 8))
    df = df.withColumns({
        "_pf": F.when(equatorial, f_eq).when(north, q).otherwise(q + 8),
        "_px": F.when(equatorial, b.bitwiseAND(n - 1)).when(north, n - 1 - pb).otherwise(pa),
        "_py": F.when(equatorial, n - 1 - a.bitwiseAND(n - 1)).when(north, n - 1 - pa).otherwise(pb),
    })
    df = _with_spread(df, F.col("_px"), "_psx")
    df = _with_spread(df, F.col("_py"), "_psy")
    df = df.withColumn(out, shl(F.col("_pf"), z * 2) + F.col("_psx").bitwiseOR(shl(F.col("_psy"), 1)))
    return df.drop("_pz", "_ps", "_pt", "_pn", "_pa", "_pb", "_pq", "_ph", "_pfa", "_pfb",
                   "_ppa", "_ppb", "_pf", "_px", "_py", "_psx", "_psy")
