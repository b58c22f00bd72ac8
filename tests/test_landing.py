"""Landing folders are listed whole: hidden names, odd characters, depth, and roots of any form."""

from __future__ import annotations

import zipfile

import pytest
from pyarrow import fs

from dealerlens.sources.archives import archive_member_manifest
from dealerlens.sources.landing import _children, file_system, landing_file_listing, list_files

NAMES = ["a.zip", "_x.zip", ".x", "_tmp/deep/er/b.zip", "daily/2025/11/über #1?.zip", "daily/%20 x,{y}.csv", ".hidden/c.txt"]


@pytest.fixture()
def root(tmp_path):
    for k, name in enumerate(NAMES):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * k)
    (tmp_path / "empty" / "folder").mkdir(parents=True)
    return tmp_path


@pytest.mark.parametrize("form", ["{}", "{}/", "file:{}", "file://{}/"])
def test_every_file_is_listed_by_its_exact_name(spark, root, form):
    uri = form.format(root)
    assert {tuple(r) for r in landing_file_listing(spark, uri).collect()} == {(name, k) for k, name in enumerate(NAMES)}
    files = list_files(spark, uri, "*.zip").collect()
    assert sorted(r["name"] for r in files) == sorted(name for name in NAMES if name.endswith(".zip"))
    for row in files:  # a listed path opens the file
        system, inner = file_system(row["path"])
        assert system.get_file_info(inner).size == row["length"]


def test_an_empty_root_has_no_rows_and_a_missing_one_is_an_error(spark, root):
    assert landing_file_listing(spark, str(root / "empty" / "folder")).count() == 0
    with pytest.raises(Exception, match="nowhere"):
        landing_file_listing(spark, str(root / "nowhere")).collect()


def test_the_root_of_a_bucket(root):
    """A bucket's root has no folder before the names, or only the bucket's."""
    system = fs.SubTreeFileSystem(str(root), fs.LocalFileSystem())
    assert {name for name, is_file, *_ in _children(system, "", "", True) if is_file} == set(NAMES)
    within = fs.SubTreeFileSystem(str(root.parent), fs.LocalFileSystem())
    for bucket in (root.name, f"{root.name}/"):
        assert {name for name, is_file, *_ in _children(within, bucket, "", True) if is_file} == set(NAMES)


def test_hidden_archives_are_in_the_manifest(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "_x.zip", "w") as archive:
        archive.writestr("category.csv", "id,name\n")
    (row,) = archive_member_manifest(spark, str(tmp_path)).collect()
    assert tuple(row) == ("_x.zip", "category.csv", 8, "category")
