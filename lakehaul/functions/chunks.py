"""Column expressions for multipart upload chunk counts, offsets and sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    least,
    lit,
)

from lakehaul.functions.columns import ColumnOrName, column, coalesce_zero
from lakehaul.schemas import CHUNKS


def chunk_count(size_bytes: ColumnOrName, chunk_bytes: ColumnOrName) -> Column:
    """Return the number of chunks in a file, using exact integer ceiling division."""
    file_size = column(size_bytes)
    chunk_size = column(chunk_bytes)
    return call_function("div", file_size, chunk_size) + (
        file_size % chunk_size > 0
    ).cast("bigint")


def chunk_offset(chunk_no: ColumnOrName, chunk_bytes: ColumnOrName) -> Column:
    """Return the byte offset of a chunk in its file. Chunk numbers are 1-based."""
    return (column(chunk_no).cast("bigint") - 1) * column(chunk_bytes)


def chunk_length(
    chunk_no: ColumnOrName, size_bytes: ColumnOrName, chunk_bytes: ColumnOrName
) -> Column:
    """Return the chunk size, or the remaining bytes for the last chunk of a file."""
    return least(chunk_bytes, column(size_bytes) - chunk_offset(chunk_no, chunk_bytes))


def chunks_or_empty(chunks: ColumnOrName) -> Column:
    """Replace a null chunk list with an empty array."""
    return coalesce(chunks, array().cast(CHUNKS))


def chunk_list_length(chunks: ColumnOrName) -> Column:
    """Return the number of chunks in a list, or 0 if the list is null."""
    return coalesce_zero(array_size(chunks)).cast("bigint")


def chunk_list_bytes(chunks: ColumnOrName) -> Column:
    """Return the total bytes in a chunk list, treating a null list or size as 0."""
    zero = lit(0).cast("bigint")
    return coalesce_zero(
        aggregate(
            chunks, zero, lambda acc, chunk: acc + coalesce_zero(chunk["size_bytes"])
        )
    )


def has_upload_id(upload_id: ColumnOrName = "upload_id") -> Column:
    """Return whether a multipart upload id is set, meaning neither null nor empty."""
    upload_id = column(upload_id)
    return upload_id.isNotNull() & (upload_id != "")
