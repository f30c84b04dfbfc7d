"""tallyspark: a Spark-native sales preparation and analytics library.

Sales invoice lines are joined to customer, address, region, division and
geocode tables, the missing months of a gap year are backfilled from
neighbouring years, missing values are imputed by median, mode and
reproducible sampling, and a de-duplicated monthly report is published.
Trend, KPI, ranking, data-quality and streaming jobs run over the same
tables.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``tallyspark.plans`` and ``tallyspark.streaming`` read a folder of tables
and compose them.
"""

from tallyspark.session import build_session, workspace

__all__ = ["build_session", "workspace"]
