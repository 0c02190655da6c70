"""What tasks rely on: the shipped library, bounded batches, and files that survive a lost attempt."""

import subprocess
import sys

import pyarrow as pa
import pytest

from demandprep.llm import files, tasks


def test_the_shipped_archive_imports_without_the_installed_library(tmp_path):
    (tmp_path / "library.zip").write_bytes(tasks.build_package_zip())
    script = (
        "import sys; sys.path.insert(0, 'library.zip'); "
        "from demandprep.llm import queries; assert 'library.zip' in queries.__file__"
    )
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=120
    )


def test_slices_are_bounded_unless_a_single_row_is_larger():
    batch = pa.record_batch({"text": [b"aa", b"", b"bb", b"c", b"ddddddd", b"e"]})
    found = [
        piece["text"].to_pylist()
        for piece in tasks.split_batches([batch], "text", max_bytes=4)
    ]
    assert found == [[b"aa", b"", b"bb"], [b"c"], [b"ddddddd"], [b"e"]]


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 4])
    ]
    found = [
        batch["key"].to_pylist() for batch in tasks.rebatch_by_group(batches, "key")
    ]
    assert found == [[1], [2, 2, 2, 3], [4]]


def test_a_lost_attempt_leaves_no_visible_file_and_a_repeated_one_no_second(tmp_path):
    with pytest.raises(OSError, match="lost"), files.published(
        f"file:{tmp_path}", "part"
    ) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with files.published(f"file:{tmp_path}", "part") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]
