"""How cases changed over time: the periods in which status and investigator stayed the same.

Every case is a sequence of states: the one it starts with and one per accepted
update. A period starts where a state differs from the one before it. Neighbours
are found through positions in one global order, so a case with very many
changes is spread over tasks like any other stretch of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators import tables
from wardlens.operators.positions import with_positions


def case_history(cases: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """(case_id, version, status, investigator_name, valid_from, valid_to, end_reason) per case and period.

    Changes count as in :func:`tables.apply_case_changes`; the periods without an end are the cases that are left
    once all changes are applied. Saved details change no period."""
    ch = tables.prepared(changes, users).checkpoint()
    adds = tables.accepted_adds(cases, ch)
    existing = cases.select("case_id", F.lit(None).cast(ch.schema["_key"].dataType).alias("_key"), "status",
                            "investigator_name", F.col("created_at").alias("valid_from"), F.lit(True).alias("_starts"))
    added = adds.select(F.col("new_case_id").alias("case_id"), "_key", F.lit("Open").alias("status"),
                        F.col("_inv").alias("investigator_name"), F.col("changed_at").alias("valid_from"),
                        F.lit(True).alias("_starts"))
    births = existing.unionByName(added)
    first_delete, updates = tables.case_ends_and_updates(ch, births.select("case_id", F.col("_key").alias("_born")))
    updates = updates.join(first_delete, "case_id", "left").where(
        F.col("_gone").isNull() | (F.col("_key") < F.col("_gone")))
    states = births.unionByName(updates.select(
        "case_id", "_key", F.col("_status").alias("status"), F.col("_inv").alias("investigator_name"),
        F.col("changed_at").alias("valid_from"), F.lit(False).alias("_starts")))
    order = [F.col("case_id"), F.col("_key").asc_nulls_first()]
    states = with_positions(states, order)
    before = states.select((F.col("position") + 1).alias("position"), F.col("status").alias("_status_before"),
                           F.col("investigator_name").alias("_name_before"))
    same = F.col("status").eqNullSafe(F.col("_status_before")) & F.col("investigator_name").eqNullSafe(
        F.col("_name_before"))
    periods = states.join(before, "position", "left").where(F.col("_starts") | ~same).select(
        "case_id", "_key", "status", "investigator_name", "valid_from")
    periods = with_positions(periods, order)
    after = periods.select((F.col("position") - 1).alias("position"), F.col("case_id").alias("_case_after"),
                           F.col("valid_from").alias("_next_from"))
    per_case = periods.groupBy("case_id").agg(F.min("position").alias("_first")).join(first_delete, "case_id", "left")
    goes_on = F.coalesce(F.col("_case_after") == F.col("case_id"), F.lit(False))
    return periods.join(after, "position", "left").join(per_case, "case_id").select(
        "case_id", (F.col("position") - F.col("_first") + 1).cast("int").alias("version"), "status",
        "investigator_name", "valid_from",
        F.when(goes_on, F.col("_next_from")).otherwise(F.col("_gone.t")).alias("valid_to"),
        F.when(goes_on, F.lit("update")).when(F.col("_gone").isNotNull(), F.lit("delete")).alias("end_reason"))
