"""Ellipsoidal distance and speed as column expressions.

Distances are geodesic lengths on the WGS-84 ellipsoid by Vincenty's inverse
solution (1975), iterated until the longitude change is below 1e-12 and
null when that takes more than 200 steps.

Two forms compute the same value.  ``vincenty_distance`` is a pure Spark
expression: the loop is a higher-order ``aggregate``, which Spark interprets
rather than compiles.  ``vincenty_metres`` is an Arrow-batched pandas UDF that
iterates whole batches with numpy, several times faster; the jobs use it.

The iteration is the costly part of a row, so trip-level views compute it
once per distinct pair of positions (a set bounded by the stations, not by
the trips) and join the result back.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.joins import join_stored

# WGS-84 semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Convergence threshold on the longitude change and the step budget.
TOLERANCE = 1e-12
MAX_STEPS = 200

POSITION_COLUMNS = [
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
]


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _finish(acc: Column) -> Column:
    """Distance from the state of the last step; 0 for coincident points."""
    one = _lit(1.0)
    a2, b2 = WGS84_A**2, WGS84_B**2
    u_sq = acc["cos2a"] * _lit((a2 - b2) / b2)
    big_a = one + u_sq / _lit(16384.0) * (
        _lit(4096.0) + u_sq * (_lit(-768.0) + u_sq * (_lit(320.0) - _lit(175.0) * u_sq))
    )
    big_b = u_sq / _lit(1024.0) * (
        _lit(256.0) + u_sq * (_lit(-128.0) + u_sq * (_lit(74.0) - _lit(47.0) * u_sq))
    )
    sin_s, cos_s, cos2sm = acc["sin_s"], acc["cos_s"], acc["cos2sm"]
    delta = big_b * sin_s * (
        cos2sm
        + big_b
        / _lit(4.0)
        * (
            cos_s * (_lit(-1.0) + _lit(2.0) * cos2sm * cos2sm)
            - big_b
            / _lit(6.0)
            * cos2sm
            * (_lit(-3.0) + _lit(4.0) * sin_s * sin_s)
            * (_lit(-3.0) + _lit(4.0) * cos2sm * cos2sm)
        )
    )
    metres = _lit(WGS84_B) * big_a * (acc["sigma"] - delta)
    return F.when(sin_s == 0, _lit(0.0)).otherwise(metres)


def vincenty_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points given in degrees; null if a coordinate is null
    or the iteration does not converge within ``MAX_STEPS`` steps."""
    f = _lit(WGS84_F)
    one = _lit(1.0)
    rad = math.pi / 180.0
    big_l = (lon2 - lon1) * _lit(rad)
    u1 = F.atan((one - f) * F.tan(lat1 * _lit(rad)))
    u2 = F.atan((one - f) * F.tan(lat2 * _lit(rad)))
    sin_u1, cos_u1 = F.sin(u1), F.cos(u1)
    sin_u2, cos_u2 = F.sin(u2), F.cos(u2)

    init = F.struct(
        big_l.alias("lam"),
        F.lit(False).alias("done"),
        _lit(0.0).alias("sin_s"),
        _lit(1.0).alias("cos_s"),
        _lit(0.0).alias("sigma"),
        _lit(0.0).alias("cos2a"),
        _lit(0.0).alias("cos2sm"),
    )

    def step(acc: Column, _i: Column) -> Column:
        lam = acc["lam"]
        sin_l, cos_l = F.sin(lam), F.cos(lam)
        sin_s = F.sqrt(
            F.pow(cos_u2 * sin_l, 2) + F.pow(cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_l, 2)
        )
        cos_s = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_l
        sigma = F.atan2(sin_s, cos_s)
        sin_a = F.when(sin_s == 0, _lit(0.0)).otherwise(cos_u1 * cos_u2 * sin_l / sin_s)
        cos2a = one - sin_a * sin_a
        cos2sm = F.when(cos2a == 0, _lit(0.0)).otherwise(cos_s - _lit(2.0) * sin_u1 * sin_u2 / cos2a)
        c = f / _lit(16.0) * cos2a * (_lit(4.0) + f * (_lit(4.0) - _lit(3.0) * cos2a))
        new_lam = big_l + (one - c) * f * sin_a * (
            sigma
            + c * sin_s * (cos2sm + c * cos_s * (_lit(-1.0) + _lit(2.0) * cos2sm * cos2sm))
        )
        done = (F.abs(new_lam - lam) < _lit(TOLERANCE)) | (sin_s == 0)
        moved = F.struct(
            new_lam.alias("lam"),
            done.alias("done"),
            sin_s.alias("sin_s"),
            cos_s.alias("cos_s"),
            sigma.alias("sigma"),
            cos2a.alias("cos2a"),
            cos2sm.alias("cos2sm"),
        )
        return F.when(acc["done"], acc).otherwise(moved)

    def finish(acc: Column) -> Column:
        return F.when(~acc["done"], F.lit(None).cast("double")).otherwise(_finish(acc))

    result = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_STEPS)), init, step, finish)
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(~any_null, result)


def _solve(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Vincenty's inverse solution over arrays; NaN where it does not converge."""
    rad = np.pi / 180.0
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = (lon2 - lon1) * rad
    u1 = np.arctan((1 - f) * np.tan(lat1 * rad))
    u2 = np.arctan((1 - f) * np.tan(lat2 * rad))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    n = len(big_l)
    lam = big_l.copy()
    done = np.zeros(n, dtype=bool)
    sin_s, cos_s, sigma = np.zeros(n), np.ones(n), np.zeros(n)
    cos2a, cos2sm = np.zeros(n), np.zeros(n)
    with np.errstate(all="ignore"):
        for _ in range(MAX_STEPS):
            live = np.flatnonzero(~done)
            if live.size == 0:
                break
            sl, cl = np.sin(lam[live]), np.cos(lam[live])
            s = np.sqrt((cu2[live] * sl) ** 2 + (cu1[live] * su2[live] - su1[live] * cu2[live] * cl) ** 2)
            c = su1[live] * su2[live] + cu1[live] * cu2[live] * cl
            g = np.arctan2(s, c)
            sa = np.where(s == 0, 0.0, cu1[live] * cu2[live] * sl / s)
            ca = 1 - sa * sa
            cm = np.where(ca == 0, 0.0, c - 2 * su1[live] * su2[live] / ca)
            k = f / 16 * ca * (4 + f * (4 - 3 * ca))
            new = big_l[live] + (1 - k) * f * sa * (g + k * s * (cm + k * c * (-1 + 2 * cm * cm)))
            converged = (np.abs(new - lam[live]) < TOLERANCE) | (s == 0)
            sin_s[live], cos_s[live], sigma[live] = s, c, g
            cos2a[live], cos2sm[live], lam[live] = ca, cm, new
            done[live[converged]] = True
        u_sq = cos2a * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta = big_b * sin_s * (
            cos2sm
            + big_b
            / 4
            * (cos_s * (-1 + 2 * cos2sm * cos2sm) - big_b / 6 * cos2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * cos2sm * cos2sm))
        )
        metres = np.where(sin_s == 0, 0.0, b * big_a * (sigma - delta))
    return np.where(done, metres, np.nan)


# Ship the solver's code with each task (pickled by value), so executors need
# no installed copy of this package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.DoubleType())
def vincenty_metres(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    """Vectorised Vincenty distance per Arrow batch; null where a coordinate is
    null or the iteration does not converge."""
    out = pd.Series(
        _solve(
            lat1.to_numpy(dtype=float, na_value=np.nan),
            lon1.to_numpy(dtype=float, na_value=np.nan),
            lat2.to_numpy(dtype=float, na_value=np.nan),
            lon2.to_numpy(dtype=float, na_value=np.nan),
        )
    )
    return out.where(out.notna(), None)


def station_pair_distances(trips: DataFrame) -> DataFrame:
    """Distance for every distinct pair of start and end positions."""
    pairs = (
        trips.select(*POSITION_COLUMNS)
        .filter(" AND ".join(f"{c} IS NOT NULL" for c in POSITION_COLUMNS))
        .distinct()
    )
    return pairs.withColumn("distance_m", vincenty_metres(*[F.col(c) for c in POSITION_COLUMNS]))


def with_distance(trips: DataFrame) -> DataFrame:
    """Adds ``distance_m`` by a join with the distances of distinct position pairs.

    The pair table grows with the square of the stations, not with the trips.
    Positions compare by value, so ``-0.0`` and
    ``0.0`` meet, as Spark normalises floating-point join keys.
    """
    distances = station_pair_distances(trips)
    return join_stored(trips, distances, POSITION_COLUMNS, "left")


def with_speed(trips: DataFrame) -> DataFrame:
    """Adds ``speed_mps``: distance over duration; null for a zero duration."""
    speed = F.when(
        F.col("tripduration") != 0, F.col("distance_m") / F.col("tripduration")
    )
    return trips.withColumn("speed_mps", speed)


def trip_speed_view(trips: DataFrame) -> DataFrame:
    """Station names, distance, duration, speed, rider type, birth year, gender."""
    return with_speed(with_distance(trips)).select(
        "start_station_name",
        "end_station_name",
        "distance_m",
        "tripduration",
        "speed_mps",
        "usertype",
        "birth_year",
        "gender",
    )
