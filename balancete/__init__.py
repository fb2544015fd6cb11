"""balancete: ledger maintenance and income-statement reporting on Apache Spark.

The library keeps a budgeting ledger (saved and staged entries), validates
entry-form requests against a flattened reporting hierarchy, imports raw
``;``-separated ledger exports, and totals committed balances into an ordered,
multi-level income statement.  Every step is a DataFrame transformation built
from Spark SQL expressions, so it runs unchanged from a laptop to a cluster.

Layout:

* ``functions``  column expressions (dates, amounts, keys, currency text)
* ``sources``    readers and writers (Parquet tables, CSV exports, versions)
* ``operators``  single-step DataFrame transformations
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the import and report jobs
"""

__version__ = "0.1.0"
