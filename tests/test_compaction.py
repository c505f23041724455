from collections import defaultdict

import pytest
from pyspark.sql.functions import input_file_name

from tablecraft import Incremental, LoadMark, compact_partitions, create_table
from tablecraft.errors import RelationError
from tests.helpers import assert_rows_equal

SCHEMA = "id int, place string"


def get_files_by_place(target):
    files = defaultdict(set)
    for place, path in target.read().select("place", input_file_name()).collect():
        files[place].add(path)
    return files


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_load_marks(
    workspace, frame
):
    target = workspace.target("t", partition_by={"place": "place"})
    batches = [
        [(0, "quiet"), (1, "busy")],
        [(1, "busy"), (2, None)],
        [(3, None), (None, "busy")],
    ]

    def load_batches():
        for batch_id, rows in enumerate(batches):
            Incremental().load(
                target, frame(SCHEMA, *rows), mark=LoadMark("feed", batch_id)
            )

    load_batches()
    files_before = get_files_by_place(target)
    assert [len(files_before[place]) for place in ("quiet", None, "busy")] == [1, 2, 3]
    compact_partitions(target, file_bytes=1)
    assert get_files_by_place(target) == files_before

    compact_partitions(target)
    files_after = get_files_by_place(target)
    assert list(map(len, files_after.values())) == [1, 1, 1]
    assert files_after["quiet"] == files_before["quiet"]

    load_batches()
    compact_partitions(target)
    assert get_files_by_place(target) == files_after
    assert_rows_equal(target.read(), [row for rows in batches for row in rows])


def test_compaction_rejects_unpartitioned_table(workspace, frame):
    create_table(target := workspace.target("t"), frame(SCHEMA, (1, "a")))
    with pytest.raises(RelationError):
        compact_partitions(target)
