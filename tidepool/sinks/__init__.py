"""Writers: idempotent micro-batch sinks and keyed outputs."""
