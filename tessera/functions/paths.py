"""Path and file-name expressions for slide listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions (lower-cased) that mark a whole-slide image.
SLIDE_EXTENSIONS = ["svs", "ndpi", "tif", "mrxs"]
# Folders that hold slides directly; a slide lying in one of them is its own case.
SLIDE_ROOTS = ["/mnt/wsi/batch_a", "/mnt/wsi/batch_b", "/archive/scans"]


def file_name(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def folder(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def extension(path: str | Column = "path") -> Column:
    """Text after the last dot of the file name, lower-cased; empty without a dot."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^.]*)$", 1))


def stem(path: str | Column = "path") -> Column:
    """File name up to its last dot (a dotted stem such as X-A1.2 stays whole)."""
    return F.regexp_extract(file_name(path), r"^(.*)\.[^.]*$", 1)


def is_slide_file(path: str | Column = "path") -> Column:
    return extension(path).isin(SLIDE_EXTENSIONS)


def case_from_folder(path: str | Column = "path", roots=SLIDE_ROOTS) -> Column:
    """Name of the folder holding the file, or the slide id when it lies in a root."""
    return F.when(folder(path).isin(list(roots)), stem(path)).otherwise(
        F.regexp_extract(folder(path), r"([^/]*)$", 1)
    )
