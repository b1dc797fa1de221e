"""Spark writer options that speed up writing many files to ``file:`` paths.

Without its native library, which PySpark does not ship, Hadoop spawns a ``chmod`` process for every file and folder
it creates. That takes far longer than writing a small Parquet file. This module subclasses ``RawLocalFileSystem`` to
set the same permissions with a system call, as the native library would. Other storage is not affected.
"""

from __future__ import annotations

import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

from barloom.sources.files import RAW_LOCAL_FS_OPTIONS

_JAR_SETTING = "spark.barloom.localFilesJar"
_CLASS = "barloom.LocalFiles"
_SOURCE = """
package barloom;

import java.io.IOException;
import java.nio.file.Files;
import java.nio.file.LinkOption;
import org.apache.hadoop.fs.Path;
import org.apache.hadoop.fs.RawLocalFileSystem;
import org.apache.hadoop.fs.permission.FsPermission;

public class LocalFiles extends RawLocalFileSystem {
    @Override
    public void setPermission(Path path, FsPermission permission) throws IOException {
        Integer mode = Integer.valueOf(permission.toShort());
        try {
            Files.setAttribute(pathToFile(path).toPath(), "unix:mode", mode, new LinkOption[0]);
        } catch (UnsupportedOperationException notUnix) {
            super.setPermission(path, permission);
        }
    }
}
"""


def get_local_write_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for the custom file system. The first call in a session ships its JAR to the executors."""
    if spark.conf.get(_JAR_SETTING, None) is None:
        jar_uri = _build_jar(spark.sparkContext)
        spark.sql(f'ADD JAR "{jar_uri}"')
        spark.conf.set(_JAR_SETTING, jar_uri)
    return RAW_LOCAL_FS_OPTIONS | {"fs.file.impl": _CLASS}


@lru_cache(1)
def _build_jar(context: SparkContext) -> str:
    """Build the JAR with Spark's bundled Janino compiler, add it to Hadoop's class loader and return its URI."""
    jvm = context._jvm
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_SOURCE)
    jar_path = (
        Path(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()))
        / "barloom-local-files.jar"
    )
    with zipfile.ZipFile(jar_path, "w") as archive:
        archive.writestr(
            f"{_CLASS.replace('.', '/')}.class", bytes(compiler.getBytecodes()[_CLASS])
        )
    urls = context._gateway.new_array(jvm.java.net.URL, 1)
    urls[0] = jvm.java.net.URL(jar_path.as_uri())
    hadoop_conf = context._jsc.hadoopConfiguration()
    hadoop_conf.setClassLoader(
        jvm.java.net.URLClassLoader(urls, hadoop_conf.getClassLoader())
    )
    return jar_path.as_uri()
