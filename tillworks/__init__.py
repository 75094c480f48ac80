"""Tillworks: a Spark data warehouse for a retailer with physical stores and a web shop."""

from tillworks.session import create_session
from tillworks.settings import Settings
from tillworks.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "create_session"]
