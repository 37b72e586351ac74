"""Tillhouse: incremental bronze, silver and gold jobs for a retail lakehouse, on PySpark."""
