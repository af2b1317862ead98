"""DataFrame operators: staging, enrichment, activity, retention, tasks, scorecard, quality."""
