"""Weather jobs: ingest, daily values, calendar-day roll-ups, quarantine and summaries."""
