"""Read and write model shards as uncompressed Arrow IPC files, which tasks can memory-map."""

import pyarrow as pa

from lakehaul.sources.task_files import open_file, publish


def write_table(table: pa.Table, path: str) -> None:
    """Write ``table`` to ``path`` as an Arrow IPC file."""
    with publish(path) as stream, pa.ipc.new_file(stream, table.schema) as writer:
        writer.write_table(table)


def memory_map_table(path: str) -> pa.Table:
    """Read an Arrow IPC file. On a mounted filesystem, columns are memory-mapped instead of copied."""
    return pa.ipc.open_file(open_file(path, mapped=True)).read_all()
