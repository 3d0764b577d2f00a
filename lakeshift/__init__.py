"""lakeshift: Spark-native jobs for data pipelines and for checking that they survive a migration.

The library is a set of ``DataFrame -> DataFrame`` operators (``lakeshift.operators``), column
functions (``lakeshift.functions``), readers and writers (``lakeshift.sources``), streaming jobs
(``lakeshift.streaming``) and end-to-end jobs over a folder of Parquet tables
(``lakeshift.plans``). Everything runs on the public PySpark API.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
