"""Read a streaming query's progress from its checkpoint directory."""

from paysieve.sources.folders import HadoopFolder

# An offset log entry has a version line and a metadata line, followed by one line per source.
_FIRST_SOURCE_LINE = 2


class CheckpointReader:
    """Read-only view of a query's checkpoint directory, safe to use while the query is running."""

    def __init__(self, folder: HadoopFolder) -> None:
        self._folder = folder

    def finished_batches(self) -> list[int]:
        """Return the committed batch IDs, newest first. Spark retains roughly the last 100."""
        batch_ids = filter(str.isdigit, self._folder.names("commits"))
        return sorted(map(int, batch_ids), reverse=True)

    def finished_at(self, batch_id: int) -> float:
        return self._folder.modified_at(f"commits/{batch_id}")

    def offset(self, batch_id: int) -> str | None:
        """Return the batch's JSON end offset for the first source, or None if nothing was read."""
        if not self._folder.has(f"offsets/{batch_id}"):
            return None
        offset = self._folder.read_text(f"offsets/{batch_id}").splitlines()[
            _FIRST_SOURCE_LINE
        ]
        return None if offset == "-" else offset

    def files_taken(self, log_offset: int) -> str:
        """Return the raw log of paths read at this offset by the first source (a file source)."""
        log_path = f"sources/0/{log_offset}"
        return self._folder.read_text(
            log_path if self._folder.has(log_path) else f"{log_path}.compact"
        )
