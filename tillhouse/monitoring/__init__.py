"""Operational monitoring views for pipeline runs, backlogs and data quality."""
