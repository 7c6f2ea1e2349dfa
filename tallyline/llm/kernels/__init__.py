"""Array code that a task applies to one bounded batch, shard or group of rows."""
