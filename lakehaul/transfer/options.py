"""Upload configuration options."""

from collections.abc import Sequence
from dataclasses import dataclass

from lakehaul.defaults import CHUNK_SIZE_MB, CONCURRENCY, MIB


@dataclass(frozen=True)
class UploadOptions:
    """File selection, destination and transfer settings for an upload.

    Attributes:
        prefix: Prepended to every object key, separated by a slash.
        recursive: Whether to scan the subdirectories of each root.
        include: Glob patterns for the base name. If any are given, a file must match at least one.
        exclude: Glob patterns for the base name. A file that matches any of them is excluded.
        chunk_bytes: The multipart threshold and chunk size. A resumed session keeps its original
            chunk size.
        concurrency: The maximum number of in-flight requests for the run, regardless of cluster size.
        skip_existing: Whether to skip files that are already stored with the same key and size.
        wave_files: Results are logged after at most this many files. By default this and
            ``wave_bytes`` are derived from the concurrency. Finished files are saved within seconds
            regardless of either setting.
        wave_bytes: Results are logged after approximately this many bytes.
    """

    prefix: str = ""
    recursive: bool = True
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    chunk_bytes: int = CHUNK_SIZE_MB * MIB
    concurrency: int = CONCURRENCY
    skip_existing: bool = False
    wave_files: int | None = None
    wave_bytes: int | None = None

    @property
    def key_start(self) -> str:
        """The prefix shared by all object keys in the upload."""
        return f"{self.prefix}/".lstrip("/")

    def __post_init__(self) -> None:
        for name in ("chunk_bytes", "concurrency", "wave_files", "wave_bytes"):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}.")
        if isinstance(self.include, str) or isinstance(self.exclude, str):
            raise ValueError("Give include and exclude as lists of globs.")
