"""fleetlens: analyses of compute-cluster traces as Spark DataFrame jobs.

``fleetlens.jobs`` holds one runnable job per analysis, taking ``(spark, folder)``;
``fleetlens.plans`` the analyses as functions of DataFrames; ``fleetlens.sources`` the typed readers
and raw-line ingest; ``fleetlens.operators`` and ``fleetlens.functions`` the reusable building
blocks; ``fleetlens.streaming`` the streams and maintained tables.
"""
