"""Per-site revenue reports over parking-lot visit transactions, built on Spark.

The library is a set of DataFrame-to-DataFrame steps. It loads visit records
from CSV lines or any tabular source, validates them, and computes total,
weekend, ISO-weekly and week-over-week revenue per site with exact decimal
money and explicit clocks. Batch jobs write text and JSON reports; streaming
jobs keep the same reports current as files land.

Subpackages:

* ``functions`` - column expressions: money, calendar and clocks.
* ``sources`` - table loading, CSV line parsing and source conforming.
* ``operators`` - the report steps, validation, change-feed merge, sketches.
* ``plans`` - multi-report jobs, report formats and sinks.
* ``streaming`` - Structured Streaming versions of ingest, merge and reports.

``parkledger.queries`` wraps the steps as ready-to-run queries over a folder
of tables, and ``python -m parkledger`` runs the four-report job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
