"""Data tests, audits, reconciliations and quarantine."""
