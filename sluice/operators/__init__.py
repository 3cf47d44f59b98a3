"""DataFrame -> DataFrame building blocks. No operator here reads or writes storage."""
