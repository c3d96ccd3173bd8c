"""Spark jobs that migrate, reshape and reconcile keyed listing records.

The package is organised the way a Spark job is built:

* ``sources``   -- declared table schemas, readers, item codecs and sinks;
* ``functions`` -- column expressions and the small per-row payload helpers;
* ``operators`` -- reusable DataFrame -> DataFrame steps (latest version,
  scoping, null pruning, deletes, upserts, schema inference);
* ``plans``     -- the catalog, search-document and reconciliation jobs;
* ``streaming`` -- the same jobs kept current from a change stream.
"""

__version__ = "0.1.0"
