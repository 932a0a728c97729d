"""Retail order analytics on Spark: a tested star schema, its load jobs, and the reports built on it."""

from tillhouse.models.catalog import Models
from tillhouse.models.stored import StoredModels, open_environment, run_sql
from tillhouse.session import build_session
from tillhouse.sources.reader import Sources
from tillhouse.storage.warehouse import Warehouse

__all__ = [
    "Models",
    "Sources",
    "StoredModels",
    "Warehouse",
    "build_session",
    "open_environment",
    "run_sql",
]
