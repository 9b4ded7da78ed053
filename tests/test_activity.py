import random

import numpy as np
from vigil.functions.geo import SPHERE_ERROR, spherical_km, vincenty_km


def _events(n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        acct = rng.choice(["A", "B", "C"])
        sec = rng.randint(0, 3 * 86_400)
        if rng.random() < 0.2 and rows:
            sec = rows[-1][1]
        rows.append((acct, sec))
    return rows


def _text(sec):
    import datetime as dt

    return (dt.datetime(2024, 1, 1) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S")


def test_sphere_stays_within_its_error(spark):
    rng = np.random.default_rng(1)
    a, b = rng.uniform(-90, 90, (2, 3000)), rng.uniform(-180, 180, (2, 3000))
    a[1, :1500], b[1, :1500] = np.clip(a[0, :1500] + rng.normal(0, 3, 1500), -90, 90), np.clip(b[0, :1500] + rng.normal(0, 3, 1500), -180, 180)
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(a[0], b[0], a[1], b[1])], "a double, b double, c double, d double")
    found = np.array([r[0] for r in table.select(spherical_km("a", "b", "c", "d")).collect()])
    exact = vincenty_km(a[0], b[0], a[1], b[1])
    assert (np.abs(found / exact - 1) < SPHERE_ERROR).all()
