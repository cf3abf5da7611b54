"""Declarative load jobs, the two pipelines and analytics over their graphs."""
