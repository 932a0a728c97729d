"""Predictive models trained and scored on Spark."""
