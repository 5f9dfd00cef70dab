import pytest
from pyspark.sql.functions import lit

from regiometer.storage.locations import Location
from regiometer.storage.portal_csv import export_single_files, write_portal_csv
from tests.support import session_settings


@pytest.fixture
def with_concat(spark):
    """Use RawLocalFileSystem, which skips checksums and supports concat like HDFS."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key, value in settings.items():
        hadoop_conf.set(key, value)
    yield
    for key in settings:
        hadoop_conf.unset(key)


@pytest.mark.parametrize("size", [0, 3000])
def test_export_uses_native_concat_when_supported(
    spark, with_concat, as_if_large, tmp_path, monkeypatch, size
):
    streamed_parts = []
    original_write_joined = Location.write_joined

    def spy_write_joined(file, prefix, parts):
        streamed_parts.extend(parts)
        original_write_joined(file, prefix, parts)

    monkeypatch.setattr(Location, "write_joined", spy_write_joined)
    folder = Location(spark, tmp_path)
    note = "é\n\nid;note\nz"
    write_portal_csv(
        spark.range(0, size, 1, 3).withColumn("note", lit(note)), folder / "parts"
    )
    part_names = (folder / "parts").names()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        export_single_files({"one": (folder / "parts", ["id", "note"])}, folder)

    expected = "id;note\n" + "".join(f'{n};"{note}"\n' for n in range(size))
    assert (tmp_path / "one.csv").read_bytes() == expected.encode()
    assert streamed_parts == []
    assert (folder.names(), (folder / "parts").names()) == (
        ["one.csv", "parts"],
        part_names,
    )
