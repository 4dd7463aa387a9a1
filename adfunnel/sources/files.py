"""Single-file I/O on any Hadoop file system, for outputs that aren't tables."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import new_scratch_path

COPY_BUFFER_BYTES = 1 << 20


class HadoopFileSystem:
    """File access using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._context = spark.sparkContext
        self._path = self._hadoop("fs.Path")
        self._settings = self._context._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._resolve(folder)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with self._replacing(path) as stream:
            stream.write(text.encode())

    def write_lines(self, path: str, lines_df: DataFrame) -> None:
        """Create or overwrite a single file from a sorted DataFrame with one string column.

        The executors write part files in parallel, which are then concatenated through a fixed-size buffer.
        """
        with self.temporary_folder("parts") as folder:
            lines_df.write.text(folder, compression="none")
            part_files = [
                name for name in self.names_in(folder) if name.startswith("part-")
            ]
            with self._replacing(path) as output_stream:
                for name in sorted(
                    part_files, key=lambda part: int(part.split("-")[1])
                ):
                    fs, part_path = self._resolve(f"{folder}/{name}")
                    with closing(fs.open(part_path)) as input_stream:
                        self._hadoop("io.IOUtils").copyBytes(
                            input_stream, output_stream, COPY_BUFFER_BYTES
                        )

    @contextmanager
    def temporary_folder(self, purpose: str) -> Iterator[str]:
        """Yield a new path in the shared scratch folder and delete it on exit."""
        path = new_scratch_path(self._spark, purpose)
        fs, hadoop_path = self._resolve(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def standby_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder name in `parent`. Delete it only on success, as an error may leave it in use."""
        name = uuid.uuid4().hex
        fs, hadoop_path = self._resolve(f"{parent}/{name}")
        yield name
        fs.delete(hadoop_path, True)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._context._jvm, f"org.apache.hadoop.{class_name}")

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        # Use the raw local file system: .crc checksum files would make a file unreadable after another tool edits it.
        return (fs.getRaw() if fs.getUri().getScheme() == "file" else fs), hadoop_path

    @contextmanager
    def _replacing(self, path: str) -> Iterator[JavaObject]:
        """Yield an output stream to a temporary file that replaces `path` only after the write completes."""
        fs, target_path = self._resolve(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        rename_enum = self._hadoop("fs.Options$Rename")
        rename_options = self._context._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        try:
            with closing(fs.create(temp_path)) as stream:
                yield stream
            # An atomic replace needs a plain rename locally, and a rename with the OVERWRITE option on HDFS.
            if fs.getUri().getScheme() != "file" or not fs.rename(
                temp_path, target_path
            ):
                file_context = self._hadoop("fs.FileContext").getFileContext(
                    fs.getUri(), self._settings
                )
                file_context.rename(temp_path, target_path, rename_options)
        finally:
            fs.delete(temp_path, False)
