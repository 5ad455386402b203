"""Small file-system helpers over the cluster's Hadoop file system.

Paths may live on HDFS, object stores or a local disk; every call goes through
the Hadoop ``FileSystem`` of the session so the same code works on all three.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a mounted disk rather than in a store with a protocol of its own."""
    fs, _, _ = _fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, length) of the data files directly or recursively under ``path``.

    Hidden files and Spark's ``_SUCCESS`` markers are skipped. The listing is
    file metadata only and is meant for folders a job wrote itself.
    """
    fs, hpath, _ = _fs_and_path(spark, path)
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith((".", "_")) or not name.endswith(suffix):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return sorted(out)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly under ``path``, without looking into its folders; none if there is no such folder."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)) if fs.exists(hpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file: write beside it, then rename over the old one, so a reader always finds one of them."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + jvm.java.util.UUID.randomUUID().toString())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(tmp), fs.makeQualified(hpath), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc, jvm = _fs_and_path(spark, src)
    if not fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")
