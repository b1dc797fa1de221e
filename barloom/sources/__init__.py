"""Storage and network I/O: inputs, the raw directory, stored tables and providers."""
