"""assayer: data checks and transformation tests for subscription purchases on Spark.

The package computes stacked subscription expiries, runs named test cases of that
rule against their expected values, checks dataset invariants (distinct-count
parity, order agreement, one-to-one keys, row counts, hourly load gaps) and
combines the verdicts into flat, nested or JSON reports, for batch tables and
for streaming loads. Every computation is a Spark DataFrame plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
