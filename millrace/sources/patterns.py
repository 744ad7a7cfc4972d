"""File patterns such as ``landing/**/*.csv``."""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from millrace import storage
from millrace.functions.columns import full_match

# Maps each glob wildcard to its regular expression.
_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}

# Matches paths that Spark scans skip because a component starts with a dot or an underscore.
HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*+(?![^/]))"


def escape_glob(location: str, special_chars: str = r"[\\*?\[\]{}]") -> str:
    """Escape glob metacharacters in a location so that Spark treats them literally."""
    return re.sub(special_chars, r"\\\g<0>", location)


def relative_path(root: str) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    uri = F.col("_metadata.file_path")
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    root_length = len(storage.absolute_path(root)) + 1
    scheme_host_and_root = rf"(?s)\A[^/]*+(?://[^/]*+)?+.{{{root_length}}}"
    return F.regexp_replace(
        F.when(uri.contains("%"), decoded_uri).otherwise(uri), scheme_host_and_root, ""
    )


def parent_folder(path: Column | str) -> Column:
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def sibling_path(path: Column, name: Column) -> Column:
    """Return the path of ``name`` in the same folder as ``path``."""
    return F.concat(F.regexp_extract(path, r"(?s)\A.*/", 0), name)


def file_columns(root: str) -> list[Column]:
    """Return the source file metadata columns ``file_path``, ``file_time`` and ``split_start``."""
    return [
        relative_path(root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("split_start"),
    ]


@dataclass(frozen=True)
class FilePattern:
    """A glob under ``root``. ``*`` and ``?`` match within a folder and ``**`` matches recursively.

    The root ends before the first wildcard, and jobs identify files by their path relative to it.
    """

    root: str
    glob: str

    @classmethod
    def parse(cls, pattern: str) -> FilePattern:
        """Split a pattern into its root and glob.

        A pattern without wildcards matches a single file, or all files under a folder.
        """
        wildcard = re.search(r"[*?]", pattern)
        if not wildcard and not storage.is_file(pattern):
            return cls(pattern.rstrip("/"), "**")
        root = pattern[: wildcard.start() if wildcard else None].rpartition("/")[0]
        return cls(root or ".", pattern.removeprefix(f"{root}/"))

    def matches(self, path: Column) -> Column:
        if self.glob == "**":
            return F.lit(True)
        tokens = re.split(r"(\*\*/|\*\*|\*|\?)", self.glob)
        regex = "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)
        return full_match(path, f"(?s){regex}")

    def scan(
        self, reader: DataFrameReader | DataStreamReader, *extra_columns: Column
    ) -> DataFrame:
        """Read the matching files, adding ``extra_columns`` derived from ``_metadata``.

        Paths matching ``HIDDEN_PATH_PATTERN`` are skipped, which suits folders written by Spark.
        For externally produced files, see ``sources.inputs``.
        """
        load_path = escape_glob(self.root)
        if "**" not in self.glob:
            # Braces turn even a single file into a glob, the only way a stream can read one.
            load_path += "/{" + escape_glob(self.glob, r"[\\\[\]{},]") + "}"
        elif "**" not in (name_glob := posixpath.basename(self.glob)):
            reader = reader.option(
                "pathGlobFilter", escape_glob(name_glob, r"[\\\[\]{}]")
            )
        df = reader.option("recursiveFileLookup", True).load(load_path)
        if "*" in self.glob or "?" in self.glob:
            df = df.where(self.matches(relative_path(self.root)))
        if "/" in self.glob and "**" not in self.glob:
            df = df.where(~relative_path(self.root).rlike(HIDDEN_PATH_PATTERN))
        return df.select("*", *extra_columns)
