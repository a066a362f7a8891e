"""lakeshore: HR lakehouse jobs on Spark.

The package refines dated employee exports through bronze, silver and gold
tables, keeps a versioned table with time travel and schema evolution,
de-identifies releases with salted tokens and value bands, filters rows by
user entitlement, and trains and applies an elastic-net regression.

Layout:

* ``sources``   - readers for the landed inputs and stored tables
* ``functions`` - column expressions (cleaning, typing, tokens, bands)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the jobs a team runs, one function per job
* ``streaming`` - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
