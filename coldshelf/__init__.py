"""Archival and retention of relational data on Spark."""

from coldshelf.pace import Pace
from coldshelf.plans.archive import ArchiveJob, Archiver
from coldshelf.plans.batches import Batching
from coldshelf.plans.cycle import run_retention_cycle
from coldshelf.plans.ledger import Ledger
from coldshelf.plans.publication import publish_tables
from coldshelf.plans.purge import purge_before, trim_after
from coldshelf.plans.split import split_database
from coldshelf.policy import Kind, Policies, TablePolicy
from coldshelf.scope import Scope
from coldshelf.session import build_session
from coldshelf.sources.parquet import ParquetDatabase

__all__ = [
    "ArchiveJob",
    "Archiver",
    "Batching",
    "Kind",
    "Ledger",
    "Pace",
    "ParquetDatabase",
    "Policies",
    "Scope",
    "TablePolicy",
    "build_session",
    "publish_tables",
    "purge_before",
    "run_retention_cycle",
    "split_database",
    "trim_after",
]
