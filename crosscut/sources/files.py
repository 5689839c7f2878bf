"""Read arbitrarily named text files as ``(file_name, line)`` DataFrames.

Spark skips files whose names start with ``_`` or ``.`` and selects the compression codec by extension. To work
around this, tasks first inspect each file: they detect compression from its magic bytes, read its header and, if
Spark would mishandle its name, copy it to a shared staging directory under a safe one. Spark then reads the lines.
"""

import io
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut import storage
from crosscut.operators.hooks import Record, map_rows
from crosscut.sources.tables import from_records

# Extensions that Spark treats as a compressed file or an in-progress upload.
SPECIAL_EXTENSIONS = (
    "gz",
    "gzip",
    "bz2",
    "deflate",
    "lz4",
    "snappy",
    "zst",
    "zstd",
    "_COPYING_",
)

# File extension -> (PyArrow codec name, magic bytes pattern).
_COMPRESSIONS = {
    "gz": ("gzip", rb"\x1f\x8b"),
    "bz2": ("bz2", rb"BZh[1-9](1AY&SY|\x17rE8P\x90)"),
    "zst": ("zstd", rb"\x28\xb5\x2f\xfd"),
}
# Leading bytes of Hadoop's block compression formats and of zlib.
_OTHER_COMPRESSION_MAGIC = rb"\x00|x[\x01\x9c\xda]"


@dataclass(frozen=True)
class TextFiles:
    """A set of text files. ``names`` maps each path Spark reads to a ``file_name``; files sharing one form a table.

    ``headers`` holds ``(file_name, line)`` for the first line of each non-empty file.
    """

    names: Mapping[str, str]
    headers: DataFrame

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, name_fn: Callable[[str], str] = str
    ) -> "TextFiles":
        """Open the regular files directly in ``folder`` (none if it is missing), applying ``name_fn`` to base names."""
        return cls.open(
            spark,
            {
                path: name_fn(storage.base_name(path))
                for path in storage.list_files(spark, folder)
            },
        )

    @classmethod
    def open(cls, spark: SparkSession, names_by_path: Mapping[str, str]) -> "TextFiles":
        """Open the UTF-8 files in ``names_by_path``. Supports plain text, gzip, bzip2 and zstandard."""
        staging_dir = storage.new_scratch_path(spark, "renamed-files")

        @cache
        def resolve_folder(folder: str) -> tuple[str, str]:
            if not storage.exists(spark, folder):
                raise FileNotFoundError(folder)
            return storage.qualify_path(spark, folder).rstrip(
                "/"
            ), storage.prepare_arrow_folder(spark, folder)

        paths, file_records = [], []
        for file_index, (path, file_name) in enumerate(names_by_path.items()):
            base_name = storage.base_name(path)
            folder, uri = resolve_folder(path.removesuffix(base_name) or ".")
            paths.append(f"{folder}/{base_name}")
            file_records.append((file_index, file_name, uri, base_name))
        inspected_df = map_rows(
            from_records(
                spark,
                file_records,
                "number int, file_name string, folder string, own_name string",
            ),
            partial(
                _inspect_file, staging=storage.prepare_arrow_folder(spark, staging_dir)
            ),
            "file_name string, line string, copy string",
        )
        headers, metrics = storage.materialize_with_metrics(
            inspected_df, copies=F.collect_list("copy")
        )
        for staged_name in metrics["copies"]:
            paths[int(staged_name.partition(".")[0])] = f"{staging_dir}/{staged_name}"
        return cls(
            dict(zip(paths, names_by_path.values())),
            headers.select("file_name", "line").dropna(),
        )

    def named(self, file_name: str) -> "TextFiles":
        """Return only the part files of the table ``file_name``."""
        names_by_path = {
            path: name for path, name in self.names.items() if name == file_name
        }
        return replace(
            self,
            names=names_by_path,
            headers=self.headers.filter(F.col("file_name") == file_name),
        )

    def lines(self) -> DataFrame:
        """Return ``(file_name, line)`` for every line."""
        return self._with_names(
            self._scan().select(_normalized_file_path(), F.col("value").alias("line"))
        )

    def marked_lines(self) -> DataFrame:
        """Return ``(file_name, line, is_header)`` for every line."""
        return self._with_names(marked_lines(self._scan(), _normalized_file_path()))

    def _scan(self) -> DataFrame:
        return self.headers.sparkSession.read.text(
            [storage.escape_glob(path) for path in self.names]
        )

    def _with_names(self, lines: DataFrame) -> DataFrame:
        lookup_records = (
            (re.sub(":/+", ":/", path, count=1), name)
            for path, name in self.names.items()
        )
        joined_df = lines.join(
            from_records(
                lines.sparkSession, lookup_records, "path string, file_name string"
            ),
            "path",
            "left",
        )
        file_name = F.coalesce(
            "file_name",
            F.raise_error(F.concat(F.lit("Read an unlisted file: "), "path")),
        )
        return joined_df.select(file_name.alias("file_name"), *lines.columns[1:])


def marked_lines(text_df: DataFrame, file: Column | None = None) -> DataFrame:
    """Return ``(file, line, is_header)`` per line of a batch or streaming text scan; ``file`` defaults to ``file_name``.

    Headers are detected by position, not content, so a repeated header later in a file remains a data line. Line
    content stays in the JVM: the Python UDF receives only a numeric key that changes at the start of each file.
    """
    first_split_key = F.expr(
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), 0)"
    )
    is_header = F.arrow_udf(_is_first_line, "boolean").asNondeterministic()(
        first_split_key
    )
    file = (
        _decode_uri("_metadata.file_name").alias("file_name") if file is None else file
    )
    flagged_df = text_df.select(
        file, F.col("value").alias("line"), is_header.alias("is_header")
    )
    # Make the line depend on is_header so Spark cannot push line filters below header detection.
    return flagged_df.withColumn(
        "line", F.when(F.isnotnull("is_header"), F.col("line"))
    )


def _is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    last_key = pa.array([0], pa.int64())
    for split_keys in batches:
        shifted_keys = pa.concat_arrays([last_key, split_keys])
        last_key = shifted_keys[-1:]
        yield pc.and_(
            pc.not_equal(split_keys, 0), pc.not_equal(split_keys, shifted_keys[:-1])
        )


def _decode_uri(uri_col: str) -> Column:
    decoded = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    return F.when(F.col(uri_col).contains("%"), decoded).otherwise(F.col(uri_col))


def _normalized_file_path() -> Column:
    """Return the source file path, normalized to a single slash after the URI scheme."""
    path = _decode_uri("_metadata.file_path")
    return F.replace(
        F.replace(path, F.lit(":///"), F.lit(":/")), F.lit("://"), F.lit(":/")
    ).alias("path")


def _inspect_file(file: Record, staging: str) -> Record:
    """Copy a file to ``staging`` if Spark would mishandle its name; return its first line and any staged name."""
    (source_fs, folder), name = FileSystem.from_uri(file["folder"]), file["own_name"]
    with source_fs.open_input_file(f"{folder}/{name}") as stream:
        leading_bytes = stream.read(16)
    extension = next(
        (
            ext
            for ext, (_, magic) in _COMPRESSIONS.items()
            if re.match(magic, leading_bytes)
        ),
        None,
    )
    has_special_extension = name.lower().endswith(
        tuple(f".{ext.lower()}" for ext in SPECIAL_EXTENSIONS)
    )
    if has_special_extension and re.match(_OTHER_COMPRESSION_MAGIC, leading_bytes):
        raise ValueError(
            f"{name} is compressed, but by none of gzip, bzip2 and zstandard"
        )
    with source_fs.open_input_stream(
        f"{folder}/{name}", extension and _COMPRESSIONS[extension][0]
    ) as stream:
        first_line = io.TextIOWrapper(stream, "utf-8-sig", "replace").readline()
    staged_name = None
    extension_matches = (
        name.endswith(f".{extension}") if extension else not has_special_extension
    )
    if name.startswith(("_", ".")) or ":" in name or not extension_matches:
        staged_name, (staging_fs, staging_dir) = (
            f"{file['number']}.{extension or 'txt'}",
            FileSystem.from_uri(staging),
        )
        copy_files(
            f"{folder}/{name}", f"{staging_dir}/{staged_name}", source_fs, staging_fs
        )
    return {
        "file_name": file["file_name"],
        "line": first_line.removesuffix("\n") if first_line else None,
        "copy": staged_name,
    }
