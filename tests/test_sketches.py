from pyspark.sql import functions as F

from tests.helpers import rows_of
from tripflow.operators import cleaning, pairs, sketches
from tripflow.sources import tables


def test_estimates_within_bounds(spark, small_dir):
    legs = cleaning.clean_teleports(tables.teleports(spark, small_dir))
    exact = {(r[0], r[1]): r[2] for r in rows_of(legs.selectExpr(
        "year(teleport_date) y", "month(teleport_date) m", "passenger_id")
        .groupBy("y", "m").agg(F.count_distinct("passenger_id")))}
    est = {(r[0], r[1]): r[2] for r in rows_of(sketches.approx_monthly_active_passengers(legs))}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    sizes = sorted(r[0] for r in rows_of(legs.groupBy("teleport_id").count().select("count")))
    n = len(sizes)
    for q, v in rows_of(sketches.approx_trip_size_quantiles(legs)):
        positions = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert any((q - 0.01) * n <= p <= (q + 0.01) * n for p in positions)

    total = legs.count()
    counts = dict(rows_of(legs.groupBy("passenger_id").count()))
    heavy = dict(rows_of(sketches.approx_frequent_passengers(legs)))
    assert {p for p, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    assert all(counts[p] >= 0.0009 * total and abs(v - counts[p]) <= 0.05 * counts[p]
               for p, v in heavy.items())

    distinct = (pairs.companion_edges(legs).where("passenger_id_1 < passenger_id_2").count())
    est_pairs = rows_of(sketches.approx_distinct_pairs(legs))[0][0]
    assert abs(est_pairs - distinct) <= 0.05 * distinct


def test_heavy_hitters_across_many_partitions(spark):
    import random
    rnd = random.Random(9)
    # A long tail of light passengers plus a few heavy ones spread unevenly over partitions.
    rows = [(rnd.randint(1000, 50000),) for _ in range(20000)]
    rows += [(1,)] * 60 + [(2,)] * 19 + [(3,)] * 25
    rnd.shuffle(rows)
    legs = spark.createDataFrame(rows, "passenger_id BIGINT").repartition(16)
    total = len(rows)
    counts = {}
    for (p,) in rows:
        counts[p] = counts.get(p, 0) + 1
    expected = {p: float(c) for p, c in counts.items() if c >= 0.001 * total}
    assert dict(rows_of(sketches.approx_frequent_passengers(legs))) == expected
