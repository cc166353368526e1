from types import SimpleNamespace

import pytest

from cohort_release.llm import frames


@pytest.mark.parametrize(
    ("given", "opened"), [("s3a", "s3"), ("s3n", "s3"), ("s3", "s3"), ("hdfs", "hdfs")]
)
def test_resolve_filesystem_normalizes_hadoop_uri_schemes(monkeypatch, given, opened):
    monkeypatch.setattr(frames, "FileSystem", SimpleNamespace(from_uri=str))
    # The URI is a dummy value.
    assert (
        frames.resolve_filesystem(f"{given}://example/s3a:")
        == f"{opened}://example/s3a:"
    )


def test_resolve_filesystem_decodes_spaces_in_local_paths(tmp_path):
    assert (
        frames.resolve_filesystem(f"file:{tmp_path}/two%20words")[1]
        == f"{tmp_path}/two words"
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    spark.conf.set(frames.ARROW_BATCH_CONFIG_KEY, 12345)
    frames.limit_arrow_batch_size(spark.range(1))
    assert spark.conf.get(frames.ARROW_BATCH_CONFIG_KEY) == "12345"
    spark.conf.unset(frames.ARROW_BATCH_CONFIG_KEY)
    frames.limit_arrow_batch_size(spark.range(1))
    assert spark.conf.get(frames.ARROW_BATCH_CONFIG_KEY) == str(
        frames.ARROW_BATCH_BYTES
    )
