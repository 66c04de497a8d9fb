"""Structured Streaming jobs over the basket topic.

Streams are read with a declared message schema (Kafka or a folder of files),
decoded with the batch operators, aggregated with event-time watermarks and
written through ``foreachBatch`` sinks that are idempotent per batch id, so a
restart from the checkpoint neither loses nor double counts a batch.
"""
