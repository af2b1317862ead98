"""Composed plans: the model chain from raw tables to marts, and the jobs that run it."""
