"""Answer a whole table of safety questions.

Every message is tagged first. Questions about risk then become scenarios of area,
category, month and hour; equal scenarios are scored once, however many people ask.
Messages without a scenario (greetings, questions without a place) pass by the joins.
"""

from __future__ import annotations

import datetime as dt
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import sanitize_text
from wardlens.functions.time import weekday_monday0
from wardlens.operators import models, risk, text

if TYPE_CHECKING:
    from wardlens.operators.features import FittedStatistics

QUESTION_LENGTH = 500
#: What an area without training rows is taken to suffer from most.
DEFAULT_TOP_CATEGORY = "Vehicle - Stolen"
SCENARIO = ("area", "category", "month", "hour")


def tagged_questions(messages: DataFrame, areas: list[str], classes: list[str], aliases: list[tuple[str, str]],
                     as_of: dt.datetime) -> DataFrame:
    """Messages with intent, area, category, hour, month and the tags that had to be guessed (``warnings``)."""
    clean = messages.select("message_id", sanitize_text("text", QUESTION_LENGTH).alias("text"))
    found = text.area_tags(clean, areas, aliases)
    intent, area, safest = text.intent_columns(F.col("q"), F.col("area"))
    rows = found.select("message_id", "text", intent.alias("intent"), area.alias("area"), safest.alias("safest_time"),
                        (F.col("warned") | F.col("area").isNull()).alias("area_warned"))
    rows = text.category_tags(rows, classes)
    asked = text.lowered(F.col("text"))
    hour, month = text.hour_from_text(asked), text.month_from_text(asked)
    risky = F.col("intent") == "risk_analysis"
    warned = F.array_compact(F.array(
        F.when((risky | (F.col("intent") == "top_crime")) & F.col("area_warned"), F.lit("area")),
        F.when(risky & F.col("category_warned"), F.lit("category")), F.when(risky & hour.isNull(), F.lit("hour"))))
    return rows.select(
        "message_id", "intent", "area", "safest_time", F.when(risky, F.col("category")).alias("category"),
        F.when(risky, F.coalesce(hour, F.lit(as_of.hour))).cast("int").alias("hour"),
        F.when(risky, F.coalesce(month, F.lit(as_of.month))).cast("int").alias("month"), warned.alias("warnings"))


def scored_scenarios(asked: DataFrame, bundle: models.Bundle, stats: FittedStatistics, as_of: dt.datetime) -> DataFrame:
    """Every distinct scenario once, with the models' outputs. Questions for the safest time ask for all travel hours."""
    hours = F.when(F.col("safest_time"), F.array(*[F.lit(h) for h in risk.SAFEST_HOURS])).otherwise(F.array("hour"))
    scenarios = asked.select("area", "category", "month", F.explode(hours).alias("hour")).distinct()
    day = F.lit(as_of).cast("timestamp")
    rows = risk.scenario_features(
        scenarios.withColumn("year", F.year(day)).withColumn("day_of_week", weekday_monday0(day)), stats,
        bundle.statistics["gazetteer"])
    scored = models.probability_of_one(bundle.classifier, rows)
    scored = models.predict_risk(bundle.regressor, scored) if bundle.regressor else scored.withColumn(
        "predicted_risk", F.lit(None).cast("double"))
    return scored.select(*SCENARIO, F.col("probability_1").alias("probability"), "predicted_risk", "severity",
                         "trend_label").checkpoint()


def with_scores(asked: DataFrame, scored: DataFrame) -> DataFrame:
    """Risk questions with their scores; for the safest time, those of the travel hour with the lowest probability."""
    travel = scored.where(F.col("hour").isin(*risk.SAFEST_HOURS)).groupBy("area", "category", "month").agg(
        F.min(F.struct("probability", "hour"))["hour"].alias("safest_hour"))
    keyed = asked.join(travel, ["area", "category", "month"], "left").withColumn(
        "safest_hour", F.when(F.col("safest_time"), F.col("safest_hour"))).withColumn(
        "scored_hour", F.coalesce("safest_hour", "hour"))
    return keyed.join(scored.withColumnRenamed("hour", "scored_hour"), ["area", "category", "month", "scored_hour"])


def answer_text(example_areas: Column) -> Column:
    """A reply in plain words for every intent."""
    intent, warned = F.col("intent"), F.size("warnings") > 0
    place = F.coalesce("area", F.lit("the area"))
    guessed = F.when(warned, F.concat(F.lit(" Guessed from your message: "), F.array_join("warnings", ", "), F.lit(".")))
    reasons = risk.explanation_reasons(F.col("scored_hour"), F.col("severity"), F.col("historical_total"),
                                       F.col("trend_label"))
    explained = risk.explanation_text(F.col("area"), F.col("risk_level"), F.col("risk_score"), reasons,
                                      F.col("probability"), F.col("predicted_risk"))
    safest = F.when(F.col("safest_hour").isNotNull(), F.format_string(
        "The safest time to travel is around %d:00. ", F.col("safest_hour")))
    crime = F.concat(F.lit("The most reported incident in "), place, F.lit(" is "), F.col("top_category"), F.lit("; "),
                     F.col("historical_total").cast("string"), F.lit(" incidents are on record."))
    reply = (F.when(intent == "empty", F.lit("Please type a question."))
             .when(intent == "greeting", F.lit("Hello! Ask about a place and a time, and I will tell you the risk there."))
             .when(intent == "missing_area", F.concat(F.lit("Please name an area, for example "), example_areas, F.lit(".")))
             .when(intent == "top_crime", crime).otherwise(F.concat(F.coalesce(safest, F.lit("")), explained)))
    return F.concat(reply, F.coalesce(guessed, F.lit("")))


def answer_messages(messages: DataFrame, bundle: models.Bundle, stats: FittedStatistics, cases: DataFrame,
                    aliases: list[tuple[str, str]], as_of: dt.datetime) -> DataFrame:
    """One answer per message: what was asked, what the records and models say, and a reply in words.

    ``as_of`` stands in for times that a message leaves open. Fields that do not apply to an intent are null."""
    values = stats.encoders.select("kind", "value").collect()
    areas = [r.value for r in values if r.kind == "area"]
    classes = [r.value for r in values if r.kind == "category"]
    tagged = tagged_questions(messages, areas, classes, aliases, as_of).checkpoint()
    named = tagged.where(F.col("area").isNotNull())
    profile = risk.area_profile(named.select("area").distinct(), stats).withColumn(
        "top_category", F.coalesce("top_category", F.lit(DEFAULT_TOP_CATEGORY))).checkpoint()
    live = risk.open_case_lookup(cases).select("area", F.col("case_id").alias("open_case_id"), "case_title",
                                               "investigator_name")
    asked = named.where(F.col("intent") == "risk_analysis")
    scored = with_scores(asked, scored_scenarios(asked, bundle, stats, as_of)).join(profile, "area").join(
        live, "area", "left")
    p, total = F.col("probability"), F.col("historical_total")
    scored = scored.withColumn("risk_score", risk.risk_score(
        p, F.col("severity"), F.col("scored_hour"), total, F.col("predicted_risk") if bundle.regressor else None))
    scored = scored.select(
        "*", risk.risk_level(F.col("risk_score")).alias("risk_level"), risk.safety_score(p, total).alias("safety_score"),
        risk.expected_incidents(p, F.col("monthly_average")).alias("expected_incidents"),
        risk.probability_tier(p).alias("probability_tier"), risk.confidence(p).alias("confidence"))
    crime = named.where(F.col("intent") == "top_crime").join(profile, "area")
    rest = tagged.where(~F.col("intent").isin("risk_analysis", "top_crime"))
    together = scored.unionByName(crime, allowMissingColumns=True).unionByName(rest, allowMissingColumns=True)
    examples = ", ".join(sorted(a for a in areas if a)[:3]) or "your district"
    return together.withColumn("answer", answer_text(F.lit(examples))).select(
        "message_id", "intent", "area", "category", "hour", "month", "historical_total", "top_category", "open_case_id",
        "warnings", "safest_hour", "probability", "safety_score", "expected_incidents", "risk_score", "risk_level",
        "answer", "probability_tier", "confidence", "trend_label", "case_title", "investigator_name")
