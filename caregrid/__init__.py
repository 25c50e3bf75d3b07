"""caregrid: a clinical records warehouse on Apache Spark.

Nine delivered feeds of a patient-record export (patients, encounters,
conditions, medications, observations, procedures, allergies, immunizations and
care plans) are loaded into bronze with lineage and record hashes, cleaned and
deduplicated into silver, modelled as a star schema in gold, and summarized by
KPI queries and stored marts. Everything is expressed with Spark DataFrames so
that Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
