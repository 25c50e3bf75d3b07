"""Patients registered under several ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.entities import PATIENTS
from caregrid.operators.groups import connect_by_keys
from caregrid.plans.silver import surviving_rows


def patient_identity_clusters(
    brz_patients: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``patient_id``, ``person_id`` (the person's smallest id) and ``id_count`` for every silver patient.

    Two ids are one person if they share the birth date and either the social
    security number or both names, spaces around them and case apart. This
    chains. The newest version of each id counts, with the identifying columns
    that silver leaves out. Missing or empty values match nothing.
    """
    people = surviving_rows(brz_patients, PATIENTS)
    ssn, first, last = (F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ("ssn", "first", "last"))

    def key(kind: str, *parts):
        complete = F.col("birthdate").isNotNull()
        for part in parts:
            complete &= part.isNotNull()
        return F.when(complete, F.to_json(F.array(F.lit(kind), F.col("birthdate").cast("string"), *parts)))

    keyed = people.select(F.col("id").alias("patient_id"), F.explode(F.array(key("ssn", ssn), key("name", first, last))).alias("key"))
    groups = connect_by_keys(keyed, "patient_id", "key", "person_id", materialize)
    sizes = groups.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count"))
    known = groups.join(sizes, "person_id")
    found = people.select(F.col("id").alias("patient_id")).join(known, "patient_id", "left")
    return found.select("patient_id", F.coalesce("person_id", "patient_id").alias("person_id"), F.coalesce("id_count", F.lit(1)).cast("bigint").alias("id_count"))
