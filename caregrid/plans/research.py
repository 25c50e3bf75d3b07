"""Encounters for research, without anything that identifies a patient."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.calendar import utc_date

OLDEST = 90
#: What others may know about a patient, besides the encounters themselves.
TRAITS = ("age", "gender", "race", "state")


def _ages(fact_encounter: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Each patient with the completed years of life on the day of the latest encounter, at most ``OLDEST``."""
    latest = fact_encounter.groupBy("patient_id").agg(utc_date(F.max("start_datetime")).alias("day"))
    month_day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    before_birthday = (month_day("day") < month_day("birth_date")).cast("int")
    years = F.year("day") - F.year("birth_date") - before_birthday
    people = dim_patient.join(latest, "patient_id")
    age = F.when(years >= 0, F.least(years, F.lit(OLDEST)))
    return people.select("patient_id", age.alias("age"), "gender", "race", "ethnicity", "state")


def _research_id(secret: str | None) -> Column:
    return F.sha2(F.concat(F.lit(secret or secrets.token_hex(32)), F.col("patient_id")), 256).alias("research_id")


def deidentified_encounters(fact_encounter: DataFrame, dim_patient: DataFrame, secret: str | None = None) -> DataFrame:
    """All encounters under a research id per patient; ids, names, full dates and places below state stay behind.

    The research id is a hash of the patient id and ``secret``: without the
    secret nobody can compute it from a list of patient ids. By default a new
    secret is drawn and forgotten, so two exports cannot be linked; pass one kept
    elsewhere to continue an earlier export. Session logs may show the plan with
    the secret, so they must be kept as safe as the patient table.
    """
    rows = fact_encounter.join(_ages(fact_encounter, dim_patient), "patient_id")
    return rows.select(
        _research_id(secret),
        F.year(utc_date("start_datetime")).alias("start_year"),
        "age", "gender", "race", "ethnicity", "state",
        "encounter_class", "encounter_code", "reason_code", "total_claim_cost",
    )


def export_encounters(fact_encounter: DataFrame, dim_patient: DataFrame, path: str, secret: str | None = None) -> DataFrame:
    """Write :func:`deidentified_encounters` to the new folder ``path``, outside the warehouse, and return it as stored."""
    deidentified_encounters(fact_encounter, dim_patient, secret).write.mode("errorifexists").parquet(path)
    return fact_encounter.sparkSession.read.parquet(path)


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _cuts(cells: DataFrame, k: int) -> DataFrame:
    """The most even ``cut`` of every group that leaves ``k`` patients on both sides: a trait and the last value before the cut."""
    # Ages are compared as numbers, the other traits as text.
    values = [
        F.struct(F.lit(at).alias("trait"), (F.col(t) if t == "age" else F.lit(None)).cast("int").alias("number"), (F.lit(None) if t == "age" else F.col(t)).cast("string").alias("word"))
        for at, t in enumerate(TRAITS)
    ]
    counts = cells.select("group", "patients", F.explode(F.array(*values)).alias("value")).groupBy("group", "value").agg(F.sum("patients").alias("n"))
    trait = Window.partitionBy("group", "value.trait")
    before = F.sum("n").over(trait.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    sides = counts.select("group", "value", before.alias("before"), (F.sum("n").over(trait) - before).alias("after"))
    possible = sides.where((F.col("before") >= k) & (F.col("after") >= k))
    return possible.groupBy("group").agg(F.min(F.struct(F.abs(F.col("before") - F.col("after")).alias("uneven"), "value"))["value"].alias("cut"))


def _beyond(cut: Column) -> Column:
    """Whether a row's value of the trait lies after the cut; NULL comes before all values."""
    last = {t: cut["number"] if t == "age" else cut["word"] for t in TRAITS}
    beyond = F.lit(False)
    for at, t in enumerate(TRAITS):
        beyond = F.when(cut["trait"] == at, F.col(t).isNotNull() & (last[t].isNull() | (F.col(t) > last[t]))).otherwise(beyond)
    return beyond


def anonymity_groups(people: DataFrame, k: int, materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every combination of traits with the ``age_from``, ``age_to``, ``genders``, ``races`` and ``states`` of its group.

    Groups are cut in two, all of them in each round, until no cut between two
    values of a trait leaves ``k`` people on both sides. Only the counts of the
    combinations take part, whatever the number of people. Fewer than ``k`` people form no group.
    """
    keep = materialize or _checkpoint
    cells = keep(people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("patients")).withColumn("group", F.lit("")))
    finished = []
    while True:
        cut = keep(cells.join(_cuts(cells, k), "group", "left"))
        finished.append(cut.where("cut IS NULL").drop("cut"))
        open_groups = cut.where("cut IS NOT NULL")
        if open_groups.isEmpty():
            break
        side = F.when(_beyond(F.col("cut")), "1").otherwise("0")
        cells = open_groups.withColumn("group", F.concat("group", side)).drop("cut")
    cells = finished[0]
    for more in finished[1:]:
        cells = cells.unionByName(more)
    cells = keep(cells)

    def all_of(trait: str) -> Column:
        # Wrapped in a struct, because a set leaves NULL out.
        return F.sort_array(F.collect_set(F.struct(trait)))[trait]

    shown = cells.groupBy("group").agg(
        F.when(F.count("age") == F.count(F.lit(1)), F.min("age")).alias("age_from"), F.max("age").alias("age_to"),
        all_of("gender").alias("genders"), all_of("race").alias("races"), all_of("state").alias("states"), F.sum("patients").alias("members"),
    )
    return cells.join(shown.where(F.col("members") >= k), "group").select(*TRAITS, "age_from", "age_to", "genders", "races", "states")


def k_anonymous_encounters(
    fact_encounter: DataFrame, dim_patient: DataFrame, k: int = 10, secret: str | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """:func:`deidentified_encounters` with traits so coarse that at least ``k`` patients share every combination.

    Instead of a patient's own age, gender, race and state, rows show the range of ages and all values of the patient's
    group. NULL is a value and comes first. Ethnicity stays behind. With fewer than ``k`` patients there are no rows.
    """
    people = _ages(fact_encounter, dim_patient).select("patient_id", *TRAITS)
    groups = anonymity_groups(people, k, materialize)
    same = [people[t].eqNullSafe(groups[t]) for t in TRAITS]
    shown = people.join(groups, same).select("patient_id", "age_from", "age_to", "genders", "races", "states")
    return fact_encounter.join(shown, "patient_id").select(
        _research_id(secret),
        F.year(utc_date("start_datetime")).alias("start_year"),
        "age_from", "age_to", "genders", "races", "states",
        "encounter_class", "encounter_code", "reason_code", "total_claim_cost",
    )


def export_k_anonymous_encounters(fact_encounter: DataFrame, dim_patient: DataFrame, path: str, k: int = 10, secret: str | None = None) -> DataFrame:
    """Write :func:`k_anonymous_encounters` to the new folder ``path``, outside the warehouse, and return it as stored."""
    k_anonymous_encounters(fact_encounter, dim_patient, k, secret).write.mode("errorifexists").parquet(path)
    return fact_encounter.sparkSession.read.parquet(path)
