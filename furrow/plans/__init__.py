"""Jobs that move data between zones. Each is idempotent and safe to restart."""
