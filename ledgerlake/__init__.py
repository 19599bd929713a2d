"""Order analytics on Spark.

Loads retail order files into related tables with duplicate skipping and
integrity checks, keeps customer and product history as type 2 slowly
changing dimensions, joins each order to the attributes in force when it was
placed, exports the result as JSON documents and answers sales, delivery and
discount questions over both, all with DataFrame operations that Catalyst
plans and the cluster executes.

Subpackages:

* ``sources``   – declared-schema readers for the incoming files, the table
  store the jobs write to, and the JSON document sink and scan.
* ``functions`` – column helpers: null-safe comparisons, database-style null
  ordering, UTC instants, and ordered key numbering at scale.
* ``operators`` – reusable DataFrame operators: first-occurrence loading,
  constraint checks, point-in-time joins, SCD2 history and connected
  components.
* ``plans``     – the named jobs and reports built from those operators.
* ``streaming`` – Structured Streaming versions of the loading jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
