"""Make this subpackage importable in the executors' Python workers."""

import io
import weakref
import zipfile
from importlib.resources import files

from pyspark.sql import SparkSession

from fluewatch.plans.lineage import new_scratch_dir
from fluewatch.sources.files import HadoopDirectory

_shipped_contexts = weakref.WeakSet()


def ship_code(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to executors via the shared directory, once per SparkContext."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    package = __name__.partition(".")[0]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        stack = [(package, files(package))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    parent, _, name = f"{new_scratch_dir(spark, package)}.zip".rpartition("/")
    HadoopDirectory(spark, parent).create_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{HadoopDirectory(spark, parent).uri}/{name}")
    _shipped_contexts.add(spark.sparkContext)
