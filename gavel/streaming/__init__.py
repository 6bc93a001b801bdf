"""Structured Streaming versions of the order-dependent jobs.

Each job takes a streaming DataFrame and writes to a checkpointed,
idempotent sink: every micro-batch is written to its own folder named after
its batch id with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it."""
