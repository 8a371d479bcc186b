"""Travel-booking ingestion, loyalty rules and reporting on Apache Spark."""

from tripledger.database import Changes, Database
from tripledger.session import build_session
from tripledger.sources.files import open_folder
from tripledger.sources.warehouse import Warehouse

__all__ = ["Changes", "Database", "Warehouse", "build_session", "open_folder"]
