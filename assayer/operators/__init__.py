"""DataFrame-to-DataFrame operators: stacking, scans, ranks, checks, cases, reports, health."""
