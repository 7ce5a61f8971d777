"""Archive maintenance: changed payloads, repairs and cleanup of old table versions."""
