"""qalyze: Spark jobs for entertainment-catalogue analytics and an Italian medical Q&A corpus.

The package is organised by role:

* ``sources``   - declared table schemas, readers and writers (Parquet, CSV, overwrite sinks)
* ``functions`` - column expressions (text cleaning, date parsing, URL rules, vector maths)
* ``operators`` - DataFrame -> DataFrame transformations (aggregations, top-k, extraction, search)
* ``plans``     - runnable jobs that read the tables from a folder and return a result DataFrame
* ``streaming`` - Structured Streaming versions of the ingestion and retrieval jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
