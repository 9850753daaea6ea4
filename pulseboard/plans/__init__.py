"""Scheduled jobs (reports, alert runs, backfills) and runners over a folder of tables."""
