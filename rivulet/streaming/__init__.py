"""The jobs as Structured Streaming queries: file-stream sources with declared schemas, checkpointed state,
and exactly-once file sinks."""
