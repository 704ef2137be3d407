"""Batch jobs. Each takes raw input tables and an output folder, and is safe to rerun if interrupted."""
