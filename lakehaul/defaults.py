"""Size units, option defaults and message strings shared across the library."""

MIB = 2**20
GIB = 2**30

# Default upload options.
CHUNK_SIZE_MB = 8
CONCURRENCY = 4
REGION = "us-east-1"

# Strings used in plans and audit logs: the label for an empty endpoint, and reasons a file is not uploaded.
DEFAULT_ENDPOINT_LABEL = "AWS (default)"
ALREADY_EXISTS_MESSAGE = "already exists in S3"
CANCELLED_MESSAGE = "Cancelled by user"
SOURCE_MISSING_MESSAGE = "no longer found under the roots"

# Limits of S3-compatible stores.
MAX_KEY_BYTES = 1024
MAX_CHUNKS = 10_000
