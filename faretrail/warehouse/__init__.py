"""The session warehouse and its loading, validation, maintenance and publishing jobs."""

from faretrail.warehouse.loading import FileLoad, Loader, LoadReport
from faretrail.warehouse.tables import Warehouse

__all__ = ["FileLoad", "LoadReport", "Loader", "Warehouse"]
