"""larder: order, review and master-data analytics for a restaurant chain, on Spark.

Raw order feeds, reviews and source-database change logs are refined into
bronze (raw), silver (clean, rule-checked) and gold (aggregated) tables, plus
the queries behind the sales and review dashboards. Every transform is a
DataFrame -> DataFrame function, so the same code serves batch jobs and
Structured Streaming queries; I/O lives in ``larder.sources`` and the runnable
jobs that read a folder of source tables live in ``larder.jobs``.
"""

__version__ = "0.1.0"
