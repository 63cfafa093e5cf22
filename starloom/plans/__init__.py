"""Load plans: jobs that run full or incremental loads of warehouse tables."""
