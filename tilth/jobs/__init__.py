"""End-to-end batch jobs that read stored input and publish results."""
