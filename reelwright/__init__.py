"""reelwright: turn messy, overlapping film sources into clean, loaded tables on Spark.

The package is organised by what a piece of code works on:

* ``sources``   - reading the raw tables and JSON records, writing and loading tables.
* ``functions`` - Column expressions: text normalisers, strict and lenient casts,
                  helpers for JSON values held as variants.
* ``operators`` - DataFrame -> DataFrame steps: record reshaping, dedup, pruning,
                  joins, pivots and data-quality reports.
* ``plans``     - the film catalogue jobs composed from the operators, and one
                  function per named query that reads the tables from a folder.
* ``streaming`` - Structured Streaming versions of the ratings load and counts.
"""

__version__ = "0.1.0"
