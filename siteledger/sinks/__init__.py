"""Output sinks. All writes are idempotent, so reruns do not duplicate rows."""
