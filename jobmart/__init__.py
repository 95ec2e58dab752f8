"""jobmart: job-market analytics as Spark DataFrame, SQL and Structured Streaming jobs.

Flows:
  * ingest   - parse the two job-board topics, unify, de-duplicate and append to staging
  * warehouse- build and incrementally maintain a star schema from staging
  * marts    - filterable dashboard aggregates and exports over the star
  * quality  - post-load verification of staging and the star
  * retrieval- vector search, skill overlap and hybrid ranking of postings and courses
  * evaluation - validation of model evaluations, IR metrics and golden-pair checks
  * pages    - field extraction from stored web pages
"""

__version__ = "0.1.0"
