"""Reprojection of tables and streams between GPS coordinates and those of Chinese web maps.

Units report WGS-84. Maps of China use GCJ-02, which is WGS-84 plus a position-dependent offset,
and the dashboard's map uses BD-09, a further distortion of GCJ-02. Every point is converted,
inside China or not, and a point with a null coordinate becomes null in both.

Each function rewrites the two named columns in place, with built-in expressions only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Krasovsky 1940 ellipsoid: semi-major axis in metres and squared eccentricity.
_SEMI_MAJOR_AXIS = "6378245D"
_ECCENTRICITY_SQUARED = "0.00669342162296594323D"

# The GCJ-02 offsets in metres, as functions of the degrees x and y from (105° E, 35° N).
_HARMONIC_TERM = "20 * sin(6 * pi() * {x}) + 20 * sin(2 * pi() * {x})"
_NORTH_OFFSET = """
    -100 + 2 * {x} + 3 * {y} + 0.2D * {y} * {y} + 0.1D * {x} * {y} + 0.2D * sqrt(abs({x}))
    + 2 / 3 * ({ripple} + 20 * sin(pi() * {y}) + 40 * sin(pi() * {y} / 3)
                        + 160 * sin(pi() * {y} / 12) + 320 * sin(pi() * {y} / 30))"""
_EAST_OFFSET = """
    300 + {x} + 2 * {y} + 0.1D * {x} * {x} + 0.1D * {x} * {y} + 0.1D * sqrt(abs({x}))
    + 2 / 3 * ({ripple} + 20 * sin(pi() * {x}) + 40 * sin(pi() * {x} / 3)
                        + 150 * sin(pi() * {x} / 12) + 300 * sin(pi() * {x} / 30))"""

# The BD-09 distortion of a point's polar coordinates, and its final shift in degrees.
_RADIUS = "sqrt({lng} * {lng} + {lat} * {lat}) + 0.00002D * sin(radians(3000 * {lat}))"
_ANGLE = "atan2({lat}, {lng}) + 0.000003D * cos(radians(3000 * {lng}))"
_SHIFT_EAST = "0.0065D"
_SHIFT_NORTH = "0.006D"

MAX_INVERTIBLE_LATITUDE = 80
INVERSION_STEPS = 6


def wgs84_to_gcj02(points: DataFrame, lng: str = "lng", lat: str = "lat") -> DataFrame:
    """Shift GPS coordinates by the GCJ-02 offset."""
    x, y = f"(`{lng}` - 105)", f"(`{lat}` - 35)"
    terms = {"x": x, "y": y, "ripple": _HARMONIC_TERM.format(x=x)}
    east = _EAST_OFFSET.format(**terms)
    north = _NORTH_OFFSET.format(**terms)
    phi = f"radians(`{lat}`)"
    flattening = f"(1 - {_ECCENTRICITY_SQUARED} * sin({phi}) * sin({phi}))"
    parallel_radius = f"({_SEMI_MAJOR_AXIS} * cos({phi}) / sqrt({flattening}))"
    meridian_radius = f"({_SEMI_MAJOR_AXIS} * (1 - {_ECCENTRICITY_SQUARED}) / ({flattening} * sqrt({flattening})))"
    return points.withColumns(
        {
            lng: F.expr(f"`{lng}` + degrees(({east}) / {parallel_radius})"),
            lat: F.expr(f"`{lat}` + degrees(({north}) / {meridian_radius})"),
        }
    )


def gcj02_to_bd09(points: DataFrame, lng: str = "lng", lat: str = "lat") -> DataFrame:
    """Turn GCJ-02 coordinates into the map's."""
    terms = {"lng": f"`{lng}`", "lat": f"`{lat}`"}
    radius = _RADIUS.format(**terms)
    angle = _ANGLE.format(**terms)
    return points.withColumns(
        {
            lng: F.expr(f"({radius}) * cos({angle}) + {_SHIFT_EAST}"),
            lat: F.expr(f"({radius}) * sin({angle}) + {_SHIFT_NORTH}"),
        }
    )


def wgs84_to_bd09(points: DataFrame, lng: str = "lng", lat: str = "lat") -> DataFrame:
    """Turn GPS coordinates into the map's."""
    return gcj02_to_bd09(wgs84_to_gcj02(points, lng, lat), lng, lat)


def bd09_to_wgs84(points: DataFrame, lng: str = "lng", lat: str = "lat") -> DataFrame:
    """Recover GPS coordinates that reproject to within 1e-8 degrees of the given map coordinates.

    The offsets have no closed inverse, but they vary slowly: correcting a guess by its error
    shrinks that error at least twentyfold. Towards the poles this stops being true, so points
    beyond `MAX_INVERTIBLE_LATITUDE`, or off the globe, become null.
    """
    invertible = F.expr(
        f"abs(`{lng}`) <= 180 AND abs(`{lat}`) <= {MAX_INVERTIBLE_LATITUDE}"
    )
    axes = {"lng": lng, "lat": lat}
    start = {
        f"_guess_{axis}": F.when(invertible, F.col(name)) for axis, name in axes.items()
    }
    trial = {f"_trial_{axis}": F.col(f"_guess_{axis}") for axis in axes}
    corrected = {
        f"_guess_{axis}": F.expr(f"_guess_{axis} + (`{name}` - _trial_{axis})")
        for axis, name in axes.items()
    }
    solved = points.withColumns(start)
    for _ in range(INVERSION_STEPS):
        solved = wgs84_to_bd09(solved.withColumns(trial), *trial).withColumns(corrected)
        # This gives each step its own generated method; all in one is too long for the JIT.
        solved = solved.selectExpr("inline(array(struct(*)))")
    solved = solved.withColumns(
        {name: F.col(f"_guess_{axis}") for axis, name in axes.items()}
    )
    return solved.select(points.columns)
