"""Jobs that read and write persisted state. Each is safe to interrupt at any point and rerun."""
