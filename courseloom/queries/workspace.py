"""Output store helpers and the default run timestamp for the queries."""

import logging
from datetime import UTC, datetime

from courseloom.schemas import CatalogueTable
from courseloom.sources.scratch import new_folder
from courseloom.sources.store import Changes, Snapshot, Store
from courseloom.sources.tables import Tables

logger = logging.getLogger(__name__)

# Default `run_time` for the queries, fixed so that their results are reproducible.
RUN_TIME = datetime(2026, 1, 5, 6, 30, tzinfo=UTC)


def create_store(tables: Tables, *seed_tables: CatalogueTable) -> Store:
    """Create a store seeded with copies of the given catalogue tables."""
    store = Store(tables.spark, new_folder(tables.spark, "store"))
    logger.info("writing to a new store at %s", store.root)
    if seed_tables:
        store.commit(
            store.current(), {table.name: tables[table.name] for table in seed_tables}
        )
    return store


def write_tables(
    tables: Tables, changes: Changes, store: Store | None = None
) -> Snapshot:
    """Commit `changes` to `store`, or to a new empty store if none is given, and return the resulting snapshot."""
    store = store or create_store(tables)
    return store.commit(store.current(), changes)
