"""Find wasted software seats and measure tool retention with Apache Spark."""

from seatlens.rules import AUDIT, DASHBOARD, WasteRules
from seatlens.session import build_session
from seatlens.sources.store import Store

__all__ = ["AUDIT", "DASHBOARD", "Store", "WasteRules", "build_session"]
