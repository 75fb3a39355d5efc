"""Scratch folder cleanup and Spark path resolution."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from ebbwatch.workspace import resolve_uri, path_exists, scratch_folder, get_shared_root


def test_scratch_folder_deletes_only_its_own_path_even_on_error(spark):
    with scratch_folder(spark, "outer") as outer:
        spark.range(1).write.parquet(outer)
        with pytest.raises(InterruptedError), scratch_folder(spark, "inner") as inner:
            spark.range(1).write.parquet(inner)
            raise InterruptedError
        assert path_exists(spark, outer) and not path_exists(spark, inner)
    assert path_exists(spark, get_shared_root(spark)) and not path_exists(spark, outer)


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    uri = urlparse(resolve_uri(spark, f"{tmp_path}/two words é"))
    assert (uri.scheme, Path(unquote(uri.path))) == ("file", tmp_path / "two words é")
