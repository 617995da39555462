"""paxaudit: survey ingestion, dataset building and classifier audits as Spark DataFrame jobs.

Subpackages:

* ``functions``  - Column -> Column helpers (text rules, seeded draws, metric formulas).
* ``operators``  - DataFrame -> DataFrame operators (cleaning, routing, sampling, features,
  models, metrics, fairness, perturbations, recourse, translation, synthetic-data audit).
* ``sources``    - readers for raw survey lines, workbooks as cells and the open-data catalogue.
* ``streaming``  - Structured Streaming jobs over newly loaded survey rows.
* ``plans``      - named jobs that read the tables from a folder and run one report each.
"""

__version__ = "0.1.0"
