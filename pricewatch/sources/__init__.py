"""Readers and writers: input tables, the history store, the outbox."""
