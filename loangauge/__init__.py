"""Lending-portfolio analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` reads and writes files, ``jobs`` and ``streaming`` contain the batch and streaming jobs that
persist results, and ``plans`` binds each analysis to a directory of Parquet tables.
"""

__version__ = "0.1.0"
