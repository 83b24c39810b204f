"""Time-ordered splits: chronological train/test split, stratified tuning sample and time-series folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.positions import with_positions

# Chronological order: date, case id (nulls last), then the remaining columns in schema order.
_TIE_COLUMNS = ("incident_time", "area", "category", "victim_gender", "premises", "area_risk_level", "year",
                "month", "hour", "day_of_week")


def chronological_order(df: DataFrame) -> list:
    rest = [F.col(c).asc() for c in _TIE_COLUMNS if c in df.columns]
    return [F.col("incident_ts").asc(), F.col("case_id").asc_nulls_last(), *rest]


def chronological_split(clean: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Clean incidents with ``position`` in time order and ``split``: the first
    floor(n * (1 - test_size)) positions train, the rest test."""
    positioned = with_positions(clean, chronological_order(clean), total_col="_n", by_column=True)
    cut = F.floor(F.col("_n") * F.lit(1.0 - test_size))
    return positioned.withColumn(
        "split", F.when(F.col("position") < cut, F.lit("train")).otherwise(F.lit("test"))).drop("_n")


def training_rows(clean: DataFrame, test_size: float = 0.2) -> DataFrame:
    """The rows :func:`chronological_split` marks 'train', without ordering the whole table.

    Rows are counted per day, and a running count over the days (one small row
    per day) says how many rows of each day train: all of the days before the
    cut, none after it. Only the one day that straddles the cut is put in
    order, to find which of its rows come first."""
    day = F.to_date("incident_ts")
    counts = clean.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounds = counts.select("_day", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.floor(F.sum("_n").over(every) * F.lit(1.0 - test_size)).alias("_cut"))
    take = F.least(F.greatest(F.col("_cut") - F.col("_before"), F.lit(0)), F.col("_n"))
    bounds = bounds.select("_day", "_n", take.alias("_take")).checkpoint()
    # One row per day of data: a small, bounded table.
    tagged = clean.join(F.broadcast(bounds), day == F.col("_day"))
    whole_days = tagged.where(F.col("_take") == F.col("_n")).select(*clean.columns)
    edge = tagged.where((F.col("_take") > 0) & (F.col("_take") < F.col("_n")))
    ranked = with_positions(edge, chronological_order(clean), position_col="_rank")
    edge_train = ranked.where(F.col("_rank") < F.col("_take")).select(*clean.columns)
    return whole_days.unionByName(edge_train)


def stratified_sample(labelled: DataFrame, size: int = 40000, seed: int = 42) -> DataFrame:
    """Exactly ``size`` rows (all rows when there are fewer) in the labels' proportions.

    Quotas are floor(size * n_l / n) with the leftover rows going to the largest
    remainders (label 0 first on ties). Within a label, rows are ranked by a
    seeded hash of their position, so every row is equally likely and the draw
    repeats for the same seed. Rows are first counted by label and the leading
    bits of the hash, which tells which of them can be drawn: only those are
    put in order."""
    keyed = labelled.withColumn("_h", F.xxhash64(F.lit(seed), F.col("position"))).withColumn(
        "_part", F.shiftright("_h", 52))
    parts = keyed.groupBy("label", "_part").agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    counts = parts.groupBy("label").agg(F.sum("_rows").alias("n_l"))
    totals = counts.agg(F.sum("n_l").alias("n"))
    shares = counts.crossJoin(totals).select(
        "label", "n_l", "n",
        F.floor(F.lit(size) * F.col("n_l") / F.col("n")).alias("base"),
        (F.lit(size) * F.col("n_l") % F.col("n")).alias("rem"))
    leftover = F.lit(size) - F.sum("base").over(Window.partitionBy(F.lit(1)))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("rem"), F.asc("label"))
    quota = F.col("base") + F.when(F.row_number().over(order) <= leftover, 1).otherwise(0)
    quotas = shares.select("label", F.when(F.col("n") <= F.lit(size), F.col("n_l")).otherwise(quota).alias("quota"))
    lower = Window.partitionBy("label").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    near = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(lower), F.lit(0))).join(
        F.broadcast(quotas), "label").where(F.col("_before") < F.col("quota"))
    # Offsets of each label in the (label, hash) order: labels are few, so this table is tiny.
    before = Window.partitionBy(F.lit(1)).orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    starts = near.groupBy("label").agg(F.sum("_rows").alias("_near"), F.first("quota").alias("quota")).select(
        "label", "quota", F.coalesce(F.sum("_near").over(before), F.lit(0)).alias("label_start"))
    drawable = keyed.join(F.broadcast(near.select("label", "_part")), ["label", "_part"]).checkpoint()
    ranked = with_positions(drawable, [F.col("label"), F.col("_h"), F.col("position")], position_col="_pos")
    picked = ranked.join(F.broadcast(starts), "label").where(F.col("_pos") - F.col("label_start") < F.col("quota"))
    return picked.select(*labelled.columns)


def time_series_folds(n_rows: DataFrame, n_splits: int = 3) -> DataFrame:
    """Fold bounds over positions 0..n-1 from a one-row DataFrame with column ``n``.

    t = n // (n_splits + 1); fold k validates the t rows from n - (n_splits - k) t and
    trains on every earlier position."""
    t = F.floor(F.col("n") / F.lit(n_splits + 1))
    folds = n_rows.select("n", t.alias("t"), F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold"))
    start = F.col("n") - (F.lit(n_splits) - F.col("fold")) * F.col("t")
    val = folds.select(F.col("fold").cast("int").alias("fold"), F.lit("validate").alias("role"),
                       start.alias("first_position"), (start + F.col("t") - 1).alias("last_position"),
                       F.col("t").alias("row_count"), F.col("t").alias("_t"))
    train = folds.select(F.col("fold").cast("int").alias("fold"), F.lit("train").alias("role"),
                         F.lit(0).cast("long").alias("first_position"), (start - 1).alias("last_position"),
                         start.alias("row_count"), F.col("t").alias("_t"))
    out = train.unionByName(val).where(F.col("_t") > 0).drop("_t")
    return out.select("fold", "role", F.col("first_position").cast("long"), F.col("last_position").cast("long"),
                      F.col("row_count").cast("long"))
