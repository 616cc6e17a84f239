"""End-to-end pipelines that combine operators, write to a warehouse and return run reports."""
