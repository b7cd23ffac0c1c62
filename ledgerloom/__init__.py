"""ledgerloom: reconcile clinic billing closings against the money received, on Spark.

The library turns raw spreadsheet rows or typed ledger exports into labelled audit rows
and prepares them for a classifier. Every step is a DataFrame-to-DataFrame function, so
one job handles any number of clinics and months (batches) in parallel.

Packages:

* ``sources``    – reading tables, choosing the current upload, workbooks in and out.
* ``functions``  – Column expressions: names, match keys, dates, amounts, similarity.
* ``operators``  – cleaning, name resolution, the four-way fan-out, audit rules,
                   features, the stratified split, profiling.
* ``plans``      – named jobs that read a data folder and return a DataFrame.
* ``streaming``  – Structured Streaming landing and reconciliation.
"""

__version__ = "0.1.0"
