"""Readers and writers: input tables, landing files, staging tables, the ledger store, the topic and HTTP."""
