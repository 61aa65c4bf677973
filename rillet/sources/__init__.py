"""Sources and sinks: table reads, landing-file ingest, JSON snapshots."""
