"""eventscope: Spark-native analytics for corporate event studies.

The package turns the raw tables of an event study on private-equity (PE)
ownership and firm performance into analysis-ready panels and statistics:

* ``operators``  DataFrame -> DataFrame building blocks (ownership matching,
  holding spells, governance enrichment, cleaning, descriptive statistics,
  principal components, least squares with diagnostics, document tracking).
* ``functions``  Column helpers (code padding, date parsing, quarter ends,
  safe ratios, distribution tails computed inside the JVM).
* ``sources``    readers and writers (Parquet tables, spreadsheet workbooks,
  versioned tables, the spell history store).
* ``plans``      end-to-end studies composed from the operators.
* ``streaming``  the incremental fetch-log state.
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``.

All row-level work runs on Spark; only small matrices whose size is bounded
by the number of variables or category levels ever reach the driver.
"""

__version__ = "0.1.0"
