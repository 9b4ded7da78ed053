"""Geodesic distance on the WGS-84 ellipsoid as a Spark expression.

Vincenty's inverse method (1975) iterates on the longitude
difference on the auxiliary sphere until it settles.  It does not settle for
nearly opposite points; their distance is the shortest way over a point about
halfway, whose two parts the method does measure.
"""

from __future__ import annotations


import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
#: Radius of the sphere that stands for the ellipsoid, and the largest relative error of its distances.
SPHERE_KM = 6371.0088
SPHERE_ERROR = 0.007


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinates_valid(lat: str | Column, lon: str | Column) -> Column:
    """True when both values are present, latitude within ±90 and longitude within ±180."""
    la, lo = _col(lat), _col(lon)
    return la.isNotNull() & lo.isNotNull() & (F.abs(la) <= 90) & (F.abs(lo) <= 180) & ~F.isnan(la) & ~F.isnan(lo)


def _over_halfway_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Distance of nearly opposite points: the least over all points a quarter turn from the first, by finer and finer grids."""
    lat, lon = np.radians(lat1)[:, None], np.radians(lon1)[:, None]
    bearing, width = np.zeros((len(lat1), 1)), np.pi
    for _ in range(6):
        tried = bearing + np.linspace(-width, width, 65)
        mid = np.arcsin(np.cos(lat) * np.cos(tried))
        along = lon + np.arctan2(np.sin(tried) * np.cos(lat), -np.sin(lat) * np.sin(mid))
        mid, along = np.degrees(mid).ravel(), np.degrees(np.arctan2(np.sin(along), np.cos(along))).ravel()
        a1, o1, a2, o2 = (np.repeat(x, 65) for x in (lat1, lon1, lat2, lon2))
        km = (vincenty_km(a1, o1, mid, along) + vincenty_km(mid, along, a2, o2)).reshape(-1, 65)
        best = km.argmin(1)[:, None]
        bearing, width = np.take_along_axis(tried, best, 1), width / 16
    return km.min(1)


def vincenty_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray, max_iter: int = 50) -> np.ndarray:
    """Vectorised Vincenty inverse distance in km; NaN where any input is NaN or out of range."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    ok = (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90) & (np.abs(lon1) <= 180) & (np.abs(lon2) <= 180)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    big_l = np.radians((lon2 - lon1 + 180.0) % 360.0 - 180.0)
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = prev = big_l.copy()
    ss = cs = sig = c2a = c2sm = np.zeros_like(lam)
    for _ in range(max_iter):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(ss, cs)
        safe_ss = np.where(ss == 0, 1.0, ss)
        sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / safe_ss)
        c2a = 1 - sa * sa
        safe_c2a = np.where(c2a == 0, 1.0, c2a)
        c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / safe_c2a)
        cc = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - cc) * f * sa * (sig + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm)))
        if np.all(~np.isfinite(lam) | (np.abs(lam - prev) < 1e-12)):
            break
    u_sq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    dsig = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm ** 2) - big_b / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    dist = np.where(ss == 0, 0.0, b * big_a * (sig - dsig) / 1000.0)
    opposite = ok & ~((np.abs(lam - prev) < 1e-9) & (np.abs(lam) <= np.pi))
    if opposite.any():
        dist[opposite] = _over_halfway_km(lat1[opposite], lon1[opposite], lat2[opposite], lon2[opposite])
    return np.where(ok, dist, np.nan)


def _vincenty_batch(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    arrays = [s.to_numpy(dtype=float, na_value=np.nan) for s in (lat1, lon1, lat2, lon2)]
    with np.errstate(invalid="ignore", divide="ignore"):
        km = vincenty_km(*arrays)
    return pd.Series(km).where(~np.isnan(km), None)


_UDF = {}


def _geodesic_udf(*cols: Column) -> Column:
    if "udf" not in _UDF:
        _UDF["udf"] = F.pandas_udf(_vincenty_batch, "double")
    return _UDF["udf"](*cols)


def geodesic_km(lat1, lon1, lat2, lon2) -> Column:
    """Ellipsoidal distance in km; null when a coordinate is missing or out of range.

    Evaluated in Arrow batches with NumPy, iterating each batch to
    convergence.  As one opaque expression it also keeps Catalyst from
    inlining the iteration into every filter that mentions the distance.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    ok = coordinates_valid(la1, lo1) & coordinates_valid(la2, lo2)
    return F.when(ok, _geodesic_udf(la1, lo1, la2, lo2))


def spherical_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere, within :data:`SPHERE_ERROR` of the geodesic; a plain expression."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2))
    return 2 * SPHERE_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half(la2 - la1) + F.cos(la1) * F.cos(la2) * half(lo2 - lo1))))


def surely_within_km(km: float, lat1, lon1, lat2, lon2) -> Column:
    """True where two valid places are closer than ``km`` whatever the sphere's error; others need the geodesic."""
    near = spherical_km(lat1, lon1, lat2, lon2) * (1 + SPHERE_ERROR) < km
    return coordinates_valid(lat1, lon1) & coordinates_valid(lat2, lon2) & near


def with_geodesic_km(df: DataFrame, name: str, lat1, lon1, lat2, lon2) -> DataFrame:
    """Add ``name`` = :func:`geodesic_km` of the four coordinate columns."""
    return df.withColumn(name, geodesic_km(lat1, lon1, lat2, lon2))


__all__ = ["geodesic_km", "with_geodesic_km", "vincenty_km", "coordinates_valid", "spherical_km", "surely_within_km"]

# Tasks receive these helpers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
