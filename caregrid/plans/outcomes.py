"""Care outcomes over gold: readmissions, disease prevalence, vaccine coverage and treatment adherence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.calendar import utc_date
from caregrid.operators.joins import join_calendar

DAY_MICROS = 86_400_000_000


def inpatient_readmissions(fact_encounter: DataFrame, dim_date: DataFrame, days: int = 30) -> DataFrame:
    """Per calendar month: inpatient stays, and how many were followed by another of the same patient within ``days``.

    A stay's end is looked up among the patient's later starts. Time is cut into
    spans of ``days``, so the next start in question lies in the span of the end or
    in the one after it, and a patient with very many stays is spread over many groups.
    """
    span = days * DAY_MICROS
    stays = fact_encounter.where(F.col("encounter_class") == "inpatient")
    stays = stays.withColumns({"__start": F.unix_micros("start_datetime"), "__end": F.unix_micros("end_datetime")})
    index = stays.where(F.col("__end") >= F.col("__start"))
    starts = stays.where("__start IS NOT NULL").select(
        "patient_id", F.floor(F.col("__start") / span).alias("span"), F.col("__start").alias("at"),
        F.col("__start").alias("start"), F.lit(None).cast("string").alias("encounter_id"),
    )
    first = F.floor(F.col("__end") / span)
    ends = index.select(
        "patient_id", F.explode(F.array(first, first + 1)).alias("span"), F.col("__end").alias("at"),
        F.lit(None).cast("bigint").alias("start"), "encounter_id",
    )
    later = Window.partitionBy("patient_id", "span").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    followed = starts.union(ends).withColumn("next", F.min("start").over(later)).where("encounter_id IS NOT NULL")
    readmitted = followed.where(F.col("next") <= F.col("at") + span).select("encounter_id").distinct()
    placed = join_calendar(index, dim_date, "start_datetime").select("encounter_id", "year", "month")
    flagged = placed.join(readmitted.withColumn("again", F.lit(1)), "encounter_id", "left")
    monthly = flagged.groupBy("year", "month").agg(F.count(F.lit(1)).alias("index_stays"), F.count("again").alias("readmitted_stays"))
    return monthly.withColumn("readmission_rate", F.col("readmitted_stays") / F.col("index_stays")).orderBy("year", "month")


def condition_prevalence_by_age_band(fact_condition: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Distinct patients per condition code and ten-year age band at diagnosis; the band is NULL without a valid age."""
    diagnosed = fact_condition.select("patient_key", "patient_id", "condition_code", "condition_start_date").distinct()
    born = diagnosed.join(dim_patient.select("patient_key", "birth_date"), "patient_key")
    start, birth = F.col("condition_start_date"), F.col("birth_date")
    before_birthday = (F.month(start) * 100 + F.dayofmonth(start)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    age = F.year(start) - F.year(birth) - before_birthday.cast("int")
    decade = F.floor(age / 10).cast("int") * 10
    band = F.when(age >= 90, "90+").when(start >= birth, F.concat_ws("-", decade, decade + 9))
    return born.groupBy("condition_code", band.alias("age_band")).agg(F.countDistinct("patient_id").alias("patients"))


def immunization_coverage_by_cohort(fact_immunization: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """For every birth-year cohort and vaccine code: patients, those vaccinated, and their share.

    Every code is listed with all years from the first to the last birth year and
    with NULL, and keeps those that are cohorts, so codes nobody in a cohort has are there too.
    """
    people = dim_patient.select("patient_key", F.year("birth_date").alias("birth_year"))
    cohorts = people.groupBy("birth_year").agg(F.count(F.lit(1)).alias("cohort_patients"))
    doses = fact_immunization.select("patient_key", "immunization_code").distinct()
    vaccinated = doses.join(people, "patient_key").groupBy("birth_year", "immunization_code").agg(F.count(F.lit(1)).alias("vaccinated_patients"))
    first, last = cohorts.agg(F.min("birth_year"), F.max("birth_year")).first()
    years = [None] if first is None else [None, *range(first, last + 1)]
    codes = doses.select("immunization_code").distinct()
    listed = codes.select("immunization_code", F.explode(F.array(*[F.lit(y).cast("int") for y in years])).alias("year"))
    pairs = listed.join(cohorts, F.col("year").eqNullSafe(F.col("birth_year"))).select("birth_year", "immunization_code", "cohort_patients")
    p, v = pairs.alias("p"), vaccinated.alias("v")
    same = F.col("p.birth_year").eqNullSafe(F.col("v.birth_year")) & F.col("p.immunization_code").eqNullSafe(F.col("v.immunization_code"))
    found = p.join(v, same, "left").select("p.*", F.coalesce("v.vaccinated_patients", F.lit(0)).alias("vaccinated_patients"))
    return found.withColumn("coverage", F.col("vaccinated_patients") / F.col("cohort_patients"))


def medication_adherence(fact_medication: DataFrame, reporting_day: dt.date) -> DataFrame:
    """Per patient and medication: first and last day covered by a prescription, days covered, and their share.

    A prescription without an end still runs on ``reporting_day``, and none counts
    beyond it. Prescriptions are first reduced to one per start day, so no group
    has more rows than there are days.
    """
    today = F.lit(reporting_day)
    end = F.least(F.coalesce(utc_date(F.col("medication_end_datetime")), today), today)
    spans = fact_medication.select("patient_id", "medication_code", utc_date(F.col("medication_start_datetime")).alias("first"), end.alias("last"))
    spans = spans.where(F.col("first") <= F.col("last")).groupBy("patient_id", "medication_code", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("patient_id", "medication_code").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    reached = spans.withColumn("reached", F.max("last").over(earlier))
    fresh = F.greatest(F.col("first"), F.date_add("reached", 1))
    added = F.greatest(F.datediff("last", fresh) + 1, F.lit(0))
    covered = reached.groupBy("patient_id", "medication_code").agg(
        F.min("first").alias("first_day"), F.max("last").alias("last_day"), F.sum(added).alias("covered_days")
    )
    return covered.withColumn("adherence", F.col("covered_days") / (F.datediff("last_day", "first_day") + 1))


def comorbidity_pairs(fact_condition: DataFrame, dim_patient: DataFrame, per_mille: int = 1) -> DataFrame:
    """Pairs of conditions (``code_a`` < ``code_b``) that at least ``per_mille`` patients in a thousand have, with ``lift``.

    ``lift`` is how much more often the pair occurs than if both conditions were
    independent. A code below the limit cannot be in such a pair and is left out
    first. Patients with the same codes are counted together before pairs are formed.
    """
    everyone = dim_patient.count()
    enough = F.col("patients") * 1000 >= everyone * per_mille
    has = fact_condition.where("condition_code IS NOT NULL").select("patient_id", F.col("condition_code").alias("code")).distinct()
    counts = has.groupBy("code").agg(F.count(F.lit(1)).alias("patients")).where(enough)
    common = has.join(counts.select("code"), "code", "left_semi")
    alike = common.groupBy("patient_id").agg(F.sort_array(F.collect_set("code")).alias("codes")).groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    firsts = alike.select("codes", "n", F.posexplode("codes").alias("at", "code_a"))
    pairs = firsts.select("n", "code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
    together = pairs.groupBy("code_a", "code_b").agg(F.sum("n").alias("patients"))
    a = counts.select(F.col("code").alias("code_a"), F.col("patients").alias("with_a"))
    b = counts.select(F.col("code").alias("code_b"), F.col("patients").alias("with_b"))
    lift = F.col("patients") * everyone / (F.col("with_a") * F.col("with_b"))
    return together.join(a, "code_a").join(b, "code_b").where(enough).select("code_a", "code_b", "patients", lift.alias("lift"))


def survival_after_diagnosis(fact_condition: DataFrame, dim_patient: DataFrame, reported: dt.date) -> DataFrame:
    """Kaplan-Meier estimate per condition: the share of patients alive ``days`` after their first diagnosis.

    Patients are followed to their death, or alive to the day ``reported``. There is
    a row for day 0 and for every day on which someone died: ``at_risk`` patients
    followed that long, ``deaths`` and ``survival``. The windows see at most one row per condition and day.
    """
    first = fact_condition.where("condition_start_date IS NOT NULL").groupBy("patient_id", "condition_code")
    first = first.agg(F.min("condition_start_date").alias("since")).join(dim_patient.select("patient_id", "death_date"), "patient_id")
    died = F.coalesce(F.col("death_date") <= F.lit(reported), F.lit(False))
    days = F.datediff(F.when(died, F.col("death_date")).otherwise(F.lit(reported)), "since")
    followed = first.select("condition_code", days.alias("days"), died.cast("int").alias("died")).where("days >= 0")
    daily = followed.groupBy("condition_code", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("died").alias("deaths"))
    start = followed.select("condition_code", F.lit(0).alias("days"), F.lit(0).alias("n"), F.lit(0).alias("deaths")).distinct()
    daily = daily.union(start).groupBy("condition_code", "days").agg(F.sum("n").alias("n"), F.sum("deaths").alias("deaths"))
    in_order = Window.partitionBy("condition_code").orderBy("days")
    at_risk = F.sum("n").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shares = daily.withColumn("at_risk", at_risk).where("deaths > 0 OR days = 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shares.select("condition_code", "days", "at_risk", "deaths", survival.alias("survival"))


def inpatient_census(fact_encounter: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per hospital and calendar day: distinct ``patients`` with an open inpatient stay, and the most stays open at once.

    A stay is open from its start up to, but not at, its end. Stays are cut at
    midnight (UTC), so each hospital and day is counted apart from all others.
    """
    stays = fact_encounter.where("encounter_class = 'inpatient' AND end_datetime > start_datetime").select(
        "organization_id", "patient_id", F.unix_micros("start_datetime").alias("start"), F.unix_micros("end_datetime").alias("end")
    )
    number = F.datediff("full_date", F.lit(dt.date(1970, 1, 1)))
    first, last = dim_date.agg(F.min(number), F.max(number)).first()
    if first is None:
        first, last = 0, -1
    opened = F.greatest(F.floor(F.col("start") / DAY_MICROS), F.lit(first))
    closed = F.least(F.floor((F.col("end") - 1) / DAY_MICROS), F.lit(last))
    daily = stays.withColumns({"opened": opened, "closed": closed}).where("opened <= closed")
    daily = daily.withColumn("number", F.explode(F.sequence("opened", "closed")))
    calendar = dim_date.select("full_date", number.cast("bigint").alias("number"))
    group = ["organization_id", "number"]
    patients = daily.groupBy(*group).agg(F.countDistinct("patient_id").alias("patients"))

    midnight = F.col("number") * DAY_MICROS
    begin = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = daily.select(*group, F.explode(F.array(begin, end)).alias("c")).groupBy(*group, F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    open_now = F.sum("change").over(Window.partitionBy(*group).orderBy("at"))
    peaks = changes.withColumn("open", open_now).groupBy(*group).agg(F.max("open").alias("peak_stays"))
    same = F.col("organization_id").eqNullSafe(F.col("hospital")) & (F.col("number") == F.col("on"))
    both = patients.join(peaks.withColumnsRenamed({"organization_id": "hospital", "number": "on"}), same).join(F.broadcast(calendar), "number")
    return both.select("organization_id", F.col("full_date").alias("day"), "patients", "peak_stays")
