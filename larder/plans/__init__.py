"""The layer builds: bronze, silver and gold tables, dashboard queries and
reconciliation reports, each a pure DataFrame -> DataFrame function."""
