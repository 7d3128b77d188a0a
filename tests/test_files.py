"""Live file listing feeds the same slide-file scan as the listing table."""

from __future__ import annotations

import os
import tempfile

from tessera.sources import files


def test_list_files_then_scan(spark):
    # Made-up slide folder for the test: empty files with slide and side-file extensions.
    root = tempfile.mkdtemp(prefix="slides-")
    os.makedirs(os.path.join(root, "case-1"))
    for name in ("case-1/S-1.svs", "case-1/S-1.xml", "S-2.SVS", "X-A1.2.ndpi", "notes.txt"):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(b"x" * 3)
    listing = files.list_files(spark, [root])
    got = sorted((r.slide_id, r.extension, r.length) for r in files.scan_slide_files(listing).collect())
    assert got == [("S-1", "svs", 3), ("S-2", "svs", 3), ("X-A1.2", "ndpi", 3)]
