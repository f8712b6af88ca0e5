"""gridwell: turn report-style production workbooks into clean, audited tables on Spark.

The package reads many workbooks in parallel, finds the titled table in each, unpivots its
year columns into unit-converted yearly records, validates them with a quarantine for rejects,
reloads production tables, keeps an append-only run and issue log, and answers reporting
queries over all of it.  Every step is a DataFrame operator; only sinks and the pipeline
runner trigger Spark actions.
"""

from gridwell.specs import CRUDE_OIL, NATURAL_GAS, SPECS, ReportSpec

__all__ = ["CRUDE_OIL", "NATURAL_GAS", "SPECS", "ReportSpec"]
