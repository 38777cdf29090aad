"""Starmill loads delivered sales files into a validated star schema and runs queries on it."""

from starmill.session import build_session
from starmill.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
