"""Batch jobs that modify a warehouse. Each publishes its changes atomically and is safe to rerun if interrupted."""
