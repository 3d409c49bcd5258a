"""End-to-end jobs: report loads, snapshot loads, reconciliation runs and statistics."""
