"""Spark jobs for the sales, inventory, purchasing and customer data of a chain of small retail stores."""

from tillwork.runtime import build_session
from tillwork.sources.dataset import DataSet, open_tables
from tillwork.tables import Change, Tables

__all__ = ["Change", "DataSet", "Tables", "build_session", "open_tables"]
