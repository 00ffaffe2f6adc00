"""Reading tables and writing snapshots and delivery batches."""

from syncbridge.sources.tables import (
    read_table, read_buffer, read_lineitems, write_snapshot, write_json_batch,
)
