"""DataFrame -> DataFrame building blocks. Each module groups one kind of work."""
