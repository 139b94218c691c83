"""specweave: Spark jobs that turn sparse motorcycle-specification records into typed tables.

The package extracts catalogue records from a parameterised REST API, lands raw JSON
snapshots, reconciles differing keys into one schema, parses measurements written as text,
profiles and deduplicates records, enforces required fields and loads wide or narrow
warehouse tables.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can prune, push down and fuse the work.
"""

__version__ = "0.1.0"
