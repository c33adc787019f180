"""The pipelines fed by Structured Streaming sources, with checkpointed, exactly-once sinks."""
