"""Short-term-rental market analytics on Spark.

The package turns periodic listing snapshots, census-tract boundaries and
tract income exports into a cleaned, tract-enriched silver table, three gold
fact tables, six analytical marts and a set of data-quality reports.  Every
step is a DataFrame-to-DataFrame function, so Catalyst plans the whole chain.

Layout:

* ``sources``   -- table readers, raw CSV parsing, income and boundary decoding
* ``functions`` -- column expressions (strict number parsing, keys, bands)
* ``operators`` -- reusable operators: spatial join, windows, profiles, graphs
* ``plans``     -- the silver, gold, mart, quality and analysis jobs
* ``sinks``     -- partitioned writers and catalog publishing
* ``streaming`` -- incremental ingestion of landed snapshot files
"""

__version__ = "0.1.0"
