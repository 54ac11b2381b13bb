"""Load daily exports into the warehouse.

A load overwrites each file's session partition, reconciles the counts and only then records the files in the
ledger. A load interrupted at any point can be rerun without losing or duplicating rows.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from faretrail.functions.text import parse_plain_number, format_plain_number
from faretrail.operators.sessions import SESSION_COLUMNS
from faretrail.runtime import WorkArea, collect_at_most
from faretrail.schemas import COORDINATES
from faretrail.settings import DEFAULT_SITE, DEFAULT_URL_RULES, Site, UrlRule
from faretrail.sources.exports import sessionize_exports
from faretrail.sources.landing import MAX_FILES, Export, find_exports, require_folder
from faretrail.warehouse.integrity import IntegrityError, require_valid_sessions
from faretrail.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)


class FileLoad(NamedTuple):
    """Load metrics for one file. Every line read counts as rejected, missing an IP address or a written page."""

    loaded_file: str
    lines_read: int
    lines_rejected: int
    hits_without_ip: int
    sessions_written: int
    pages_written: int


@dataclass(frozen=True)
class LoadReport:
    """The result of a run: metrics for each loaded file and the missing headers of each rejected file."""

    loaded: list[FileLoad]
    refused: dict[str, list[str]]

    @property
    def files(self) -> list[str]:
        return [load.loaded_file for load in self.loaded]

    def __str__(self) -> str:
        session_count = sum(load.sessions_written for load in self.loaded)
        return f"files loaded: {len(self.loaded)}, refused: {len(self.refused)}; sessions written: {session_count}"


def read_loaded_sessions(warehouse: Warehouse, files: Collection[str]) -> DataFrame:
    """Read the stored sessions of ``files`` in the sessionization output schema: numeric coordinates and no id."""
    stored = warehouse.sessions.read(files)
    return stored.withColumns(
        {name: parse_plain_number(name) for name in COORDINATES}
    ).selectExpr(*SESSION_COLUMNS)


@dataclass(frozen=True)
class Loader:
    """Loads the daily files in a landing folder, identified by ``site.file_pattern``."""

    warehouse: Warehouse
    folder: str
    rules: Sequence[UrlRule] = DEFAULT_URL_RULES
    site: Site = DEFAULT_SITE

    def load_next_file(self) -> LoadReport:
        """Run the daily job: load the first pending file in name order."""
        return self.load_pending(max_files=1)

    def backfill(self, max_files: int = 7) -> LoadReport:
        """Load up to ``max_files`` pending files, one week's worth by default."""
        return self.load_pending(max_files)

    def load_pending(
        self, max_files: int | None = None, only: Collection[str] | None = None
    ) -> LoadReport:
        """Load the files not yet in the ledger, in name order, using a single Spark plan.

        ``only`` restricts the run to the named files. A file with an invalid header is reported and skipped.
        """
        load_times = self._load_times(only)
        exports, rejected = self._find(
            lambda name, _: name not in load_times and (only is None or name in only)
        )
        return LoadReport(self._load(exports[:max_files]), rejected)

    def reload_changed(self) -> LoadReport:
        """Reload the files that were modified after being loaded, or whose load time is unknown."""
        load_times = self._load_times()
        exports, rejected = self._find(
            lambda name, mtime: name in load_times
            and (load_times[name] or datetime.min) < mtime
        )
        return LoadReport(self._load(exports), rejected)

    def rebuild(self) -> LoadReport:
        """Drop and recreate the warehouse, then load every readable daily file.

        The folder is listed first, so an invalid path fails before anything is dropped.
        """
        exports, rejected = self._find()
        self.warehouse.drop()
        self.warehouse.set_up()
        return LoadReport(self._load(exports), rejected)

    def _find(
        self, file_filter: Callable[[str, datetime], bool] | None = None
    ) -> tuple[list[Export], dict[str, list[str]]]:
        return find_exports(self.warehouse.spark, self.folder, self.site, file_filter)

    def _load_times(
        self, only: Collection[str] | None = None
    ) -> dict[str, datetime | None]:
        """Return load times by file from the ledger. Checks that the landing folder exists, then creates missing tables."""
        require_folder(self.warehouse.spark, self.folder)
        self.warehouse.set_up()
        return dict(
            collect_at_most(
                self.warehouse.ledger.read(only), MAX_FILES, "ledger entries"
            )
        )

    def _load(self, exports: Sequence[Export]) -> list[FileLoad]:
        if not exports:
            return []
        spark = self.warehouse.spark
        table = self.warehouse.sessions
        file_names = [export.name for export in exports]
        # Capture the time before reading, so that a file modified during the load is later detected as changed.
        started_at = datetime.now(timezone.utc).replace(tzinfo=None)
        with WorkArea(spark) as work_area:
            sessions, line_counts = sessionize_exports(
                spark, exports, work_area, self.rules, self.site
            )
            sessions_with_ids = self._as_stored(sessions)
            expected_session_count = require_valid_sessions(sessions_with_ids)
            table.replace_partitions(
                sessions_with_ids,
                [name for name in file_names if not line_counts[name].valid],
            )

        totals = (
            table.read(file_names)
            .groupBy("source_file")
            .agg(F.count("*"), F.sum("num_pages_accessed"))
            .collect()
        )
        stored_counts = {name: (count, pages) for name, count, pages in totals}
        loads = [
            FileLoad(
                name,
                counts.read,
                counts.rejected,
                counts.without_ip,
                *stored_counts.get(name, (0, 0)),
            )
            for name, counts in line_counts.items()
        ]
        page_counts_match = all(
            load.pages_written == line_counts[load.loaded_file].valid for load in loads
        )
        if (
            not page_counts_match
            or sum(load.sessions_written for load in loads) != expected_session_count
        ):
            raise IntegrityError(
                f"the session table does not hold what was written: {loads}"
            )

        self.warehouse.record_loads(file_names, started_at)
        for load in loads:
            logger.info(
                "%s: %d sessions written", load.loaded_file, load.sessions_written
            )
        return loads

    def _as_stored(self, sessions: DataFrame) -> DataFrame:
        """Format coordinates for storage and assign ids from a newly reserved range, to avoid scanning stored sessions."""
        first_id = self.warehouse.sessions.reserve_ids(
            (sessions.agg(F.max("serial")).first()[0] or 0) + 1
        )
        return sessions.withColumns(
            {
                "id": col("serial") + first_id,
                **{name: format_plain_number(name) for name in COORDINATES},
            }
        )
