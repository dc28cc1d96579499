"""Preparing text for language-model training, as Spark jobs.

Each module holds one operation over a table of documents, pages or vectors,
and the job that runs it over a folder of Parquet tables.  The rest of the
library does not depend on this package.
"""
