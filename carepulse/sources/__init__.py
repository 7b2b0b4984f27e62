"""Table schemas, readers and writers."""

from carepulse.sources.schemas import SCHEMAS
from carepulse.sources.storage import (
    cut_lineage,
    ensure_checkpoint_dir,
    source_tag,
    stored_table,
    table_location,
    warehouse,
    write_table,
    written_step,
)
from carepulse.sources.tables import read_table, stream_table, table_path

__all__ = [
    "SCHEMAS",
    "cut_lineage",
    "ensure_checkpoint_dir",
    "read_table",
    "source_tag",
    "stored_table",
    "stream_table",
    "table_location",
    "table_path",
    "warehouse",
    "write_table",
    "written_step",
]
