"""Jobs that read from and write to the data lake. Each is safe to rerun after a failure."""
