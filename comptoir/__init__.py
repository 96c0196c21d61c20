"""Comptoir: an online shop's reporting warehouse on Apache Spark."""

from comptoir.maintenance.refresh import refresh_warehouse
from comptoir.session import build_session
from comptoir.shop import Shop
from comptoir.sources.raw import Source, SourceError
from comptoir.storage.warehouse import Warehouse

__all__ = [
    "Shop",
    "Source",
    "SourceError",
    "Warehouse",
    "build_session",
    "refresh_warehouse",
]
