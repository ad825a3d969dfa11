"""Bronze, silver and gold warehouse for apartment listings, built on Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions: typed text conversion, rounding and formatting,
  exact and approximate quantiles.
* ``operators`` - reusable ``DataFrame -> DataFrame`` steps: cleaning, star-schema
  building, keyed lookups and data-quality checks.
* ``sources`` - table access, CSV ingest, the raw scrape feed and versioned publishing.
* ``plans`` - the listing pipeline and its reports composed from the operators.
* ``streaming`` - incremental ingest of landed feed files with Structured Streaming.
"""

__version__ = "0.1.0"
