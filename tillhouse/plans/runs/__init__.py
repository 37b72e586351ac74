"""End-to-end pipeline runs, including watermark tracking, audit logging and exports."""
