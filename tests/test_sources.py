"""Text-line order and table helpers."""

import os
import tempfile
from sensorflow.sources.text import read_lines


def test_read_lines_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # made-up text files for the test
    for name, lines in [("a.txt", ["hello world", "", "x"]), ("b.txt", ["b1", "b2"])]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
    rows = read_lines(spark, folder).orderBy("line_order").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_name), []).append(r.value)
    assert by_file == {"a.txt": ["hello world", "", "x"], "b.txt": ["b1", "b2"]}
