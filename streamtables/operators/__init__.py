"""DataFrame operators: changelogs, ordered scans, windows, joins, rankings, quality gates."""
