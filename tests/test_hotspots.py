"""Map points: count per area, jitter bounds, repeatability and thinning."""

from pyspark.sql import functions as F

from wardlens.operators import hotspots


def _tiered(spark, counts):
    rows = [(f"A{i:02d}", n, 0, "Theft", 41.0, -87.0) for i, n in enumerate(counts)]
    cells = spark.createDataFrame(rows, "area string, incident_count long, live_count long, top_category string, "
                                        "lat double, lng double")
    return hotspots.with_tiers(cells)


def test_points_per_area_and_jitter(spark):
    pts = hotspots.heatmap_points(_tiered(spark, [1, 4999, 5000, 12000, 99999]))
    per_area = {r.area: r["count"] for r in pts.groupBy("area").count().collect()}
    assert per_area == {"A00": 1, "A01": 1, "A02": 2, "A03": 3, "A04": 3}
    bad = pts.where((F.abs(F.col("lat") - 41.0) > 0.012 + 1e-9) | (F.abs(F.col("lng") + 87.0) > 0.012 + 1e-9))
    assert bad.count() == 0
    again = hotspots.heatmap_points(_tiered(spark, [1, 4999, 5000, 12000, 99999]))
    assert sorted(map(tuple, pts.collect())) == sorted(map(tuple, again.collect()))


def test_thinning_keeps_every_step_th_point(spark):
    pts = hotspots.heatmap_points(_tiered(spark, [20000] * 10), max_points=7)
    got = [(r.area, r.point_index) for r in pts.orderBy("area", "point_index").collect()]
    every = [(f"A{i:02d}", k) for i in range(10) for k in (1, 2, 3)]
    step = len(every) // 7
    assert got == every[::step][:7]


def test_single_cell_is_high(spark):
    row = _tiered(spark, [42]).first()
    assert row.tier == "high" and row.intensity == 1.0
