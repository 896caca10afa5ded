"""Data sinks. Each write goes to a new directory and is committed only once complete; nothing is deleted."""
