"""Composite dataflows: the zone pipeline, stored-zone jobs and named report jobs."""
