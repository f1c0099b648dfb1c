"""Multi-step jobs that read from and write to storage, for scheduled or ad hoc runs."""
