"""An append-only log of small text entries, each committed atomically."""

from pyspark.sql import SparkSession

from barloom.sources import folders


class Journal:
    """A directory of immutable entries, versioned from 1. Only one writer can commit a given version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._entries: dict[int, str] = {}

    def version(self) -> int:
        """Return the latest version, or 0 if the journal is empty."""
        return max(
            (
                int(name)
                for name in folders.list_children(self.spark, self.path)
                if name.isdigit()
            ),
            default=0,
        )

    def entry(self, version: int) -> str:
        if version not in self._entries:
            self._entries[version] = folders.read_text(
                self.spark, f"{self.path}/{version:08d}"
            )
        return self._entries[version]

    def latest(self) -> str | None:
        version = self.version()
        return self.entry(version) if version else None

    def claim(self, version: int, text: str) -> bool:
        """Try to commit ``text`` as ``version``. Return False if that version already exists."""
        return folders.create_exclusively(
            self.spark, f"{self.path}/{version:08d}", text
        )

    def append(self, text: str) -> None:
        """Append ``text``, retrying on write conflicts. No-op if it already matches the latest entry."""
        while self.latest() != text and not self.claim(self.version() + 1, text):
            continue
