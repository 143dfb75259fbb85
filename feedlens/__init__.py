"""feedlens: feed ingestion and pipeline analytics on Apache Spark.

The package is a set of DataFrame operators (``feedlens.operators``), column
expression helpers (``feedlens.functions``), readers (``feedlens.sources``),
writers (``feedlens.sinks``), Structured Streaming jobs
(``feedlens.streaming``) and ready-made jobs over a folder of tables
(``feedlens.plans``).
"""

__version__ = "0.1.0"
