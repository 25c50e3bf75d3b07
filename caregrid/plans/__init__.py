"""The warehouse's datasets and queries, composed from :mod:`caregrid.operators`.

- :mod:`~caregrid.plans.bronze`: typed ingest of delivered feed files with lineage and record hash
- :mod:`~caregrid.plans.silver`: cleaning, newest-version deduplication, patient checks, upserts
- :mod:`~caregrid.plans.gold`: patient and date dimensions, six facts
- :mod:`~caregrid.plans.kpis`: utilization, cost and demographic KPIs
- :mod:`~caregrid.plans.marts`: stored analytics marts
- :mod:`~caregrid.plans.quality`: data-quality checks and audits
- :mod:`~caregrid.plans.pipeline`: one job per layer and the full warehouse run
"""
