"""The exact percentile against sorting, on generated values, ties and hot groups."""

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterwise.operators.outliers import exact_quantile, grouped_exact_quantile, target_rank

VALUES = st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False),
                            st.just(float("nan")), st.none()), min_size=0, max_size=300)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(VALUES, st.sampled_from([0.05, 0.5, 0.95, 0.99]))
def test_exact_quantile_matches_sorting(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "fare_amount double").repartition(3)
    finite = sorted(v for v in values if v is not None and not math.isnan(v))
    n, got = exact_quantile(df, "fare_amount", p, materialize_values=False)
    assert n == len(finite)
    assert got == (finite[target_rank(len(finite), p) - 1] if finite else None)


def test_grouped_exact_quantile_with_hot_group_and_ties(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.choice([5, 5, 5, 7, 9, 11]))) for _ in range(20000)]
    rows += [("hot", 70.0)] * 3000  # a tie block at the upper tail
    rows += [(f"g{i}", float(rng.randint(0, 100))) for i in range(40) for _ in range(30)]
    rows += [("empty", float("nan"))]
    df = spark.createDataFrame(rows, "g string, fare_amount double").repartition(8)
    got = {r["g"]: r["cutoff"] for r in grouped_exact_quantile(df, "g", "fare_amount", 0.95).collect()}
    groups: dict = {}
    for g, v in rows:
        if not math.isnan(v):
            groups.setdefault(g, []).append(v)
    expected = {g: sorted(vs)[target_rank(len(vs), 0.95) - 1] for g, vs in groups.items()}
    assert got == expected
