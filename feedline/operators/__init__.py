"""DataFrame -> DataFrame building blocks; all lazy, all built-in expressions."""
