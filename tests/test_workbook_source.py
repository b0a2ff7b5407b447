"""The workbook data source against decoding the same files from a table."""

import pytest
from tillroll.sources.tables import read_table
from tillroll.sources.workbook_source import WorkbookReader


@pytest.fixture(scope="module")
def uploads(spark, data_root, tmp_path_factory):
    """Stored workbooks as files, with an empty and a cut one made up for the test."""
    files = [(r["file_id"], bytes(r["content"])) for r in read_table(spark, f"{data_root}/sf0.001", "workbook_files").collect()]
    last = max(i for i, _ in files)
    files += [(last + 1, b""), (last + 2, files[0][1][:100])]
    folder = tmp_path_factory.mktemp("uploads")
    for file_id, content in files:
        (folder / f"{file_id}.xlsx").write_bytes(content)
    (folder / "notes.txt").write_text("no workbook")
    return str(folder), spark.createDataFrame(files, "file_id bigint, content binary")


def test_groups_follow_the_size_of_files(uploads, tmp_path):
    folder, files = uploads
    ids = sorted(r["file_id"] for r in files.select("file_id").collect())
    for size in (1, 10**4, 10**9):
        groups = WorkbookReader(folder, size).partitions()
        assert [i for g in groups for i, _ in g.files] == ids
    assert len(groups) == 1
    assert WorkbookReader(str(tmp_path), 1).partitions()[0].files == []
    (tmp_path / "january.xlsx").write_bytes(b"")
    with pytest.raises(ValueError, match="january"):
        WorkbookReader(str(tmp_path), 1).partitions()
