"""woeflow: credit-scorecard modelling and monitoring as Spark DataFrame jobs.

The package assembles feature tables from long feature rows and device
profiles, bins variables against a 0/1 outcome, ranks them by information
value, encodes them as weight of evidence (WOE), selects variables and fits
logistic regressions, scores rows, and reports discrimination (KS, lift, AUC,
Gini) and population drift (PSI, SSI).

Layout:

* ``functions`` - reusable Column expressions and distributed helpers
  (number parsing, bin statistics, bin lookups, running sums, quantiles).
* ``sources``   - readers and writers (Parquet tables, CSV, staged tables,
  partitioned writes, exports, model persistence).
* ``operators`` - DataFrame-in / DataFrame-out building blocks.
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
