"""Structured Streaming jobs: continuously maintained departures, station
coordinates and trip ingest. Each sink commits a micro-batch atomically, tagged
with its batch id, so a batch replayed after a restart is never applied twice."""
