"""crudeflow: crude-oil exchange data jobs on Spark.

Loads daily settlement exports and trade exports without duplicates, builds the
pipeline nomination calendar, derives the prompt-month (spot) price series and
implied outright prices next to public benchmarks, and converts traded volumes
in mixed units into barrels per day by delivery month and market.

Sub-packages:

* ``functions``  - Column -> Column expressions (parsing, calendars, units).
* ``sources``    - readers for landed export files and stored tables.
* ``operators``  - reusable DataFrame operators (first-row dedup, key merge,
  as-of lookup, date spines).
* ``plans``      - the jobs themselves, one module per subject area.
* ``streaming``  - Structured Streaming ingest of export inboxes.
* ``jobs``       - one function per job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
