"""A quarantine table of the raw lines excluded from sessionization, for the exporter's maintainers to review."""

from faretrail.runtime import WorkArea
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.catalog import Database, Table
from faretrail.sources.exports import read_lines, set_aside_lines
from faretrail.sources.landing import readable_exports


def quarantine_lines(
    database: Database, folder: str, site: Site = DEFAULT_SITE
) -> Table:
    """Write each readable daily file's invalid lines, with their rejection reason, to the ``quarantine`` table.

    Each file's partition is overwritten on every run, so it is cleared once the file has been corrected.
    """
    spark = database.spark
    exports = readable_exports(spark, folder, site)
    table = database.table(
        "quarantine", "source_file string, line string, reason string", "source_file"
    ).create()
    with WorkArea(spark) as work_area:
        invalid_lines = set_aside_lines(read_lines(spark, exports, site), work_area)
        table.replace_partitions(invalid_lines, [export.name for export in exports])
    return table
