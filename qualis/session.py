"""Session-level helpers: the shared work folder, checkpoints and the package on the executors."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Without a scheme the path belongs to the cluster's default file system, which all hosts share.
DEFAULT_SHARED_DIR = "/tmp/checkpoints"
_shipped: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``, else the one set with
    ``SparkContext.setCheckpointDir``, else ``DEFAULT_SHARED_DIR``.  That last
    one needs a default file system that all hosts share: on a cluster whose
    default is each host's own disk, a folder must be named.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if base is None:
        default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
        _refuse_own_disks(context.master, default.getScheme())
    return (base or DEFAULT_SHARED_DIR).rstrip("/")


def _refuse_own_disks(master: str, scheme: str) -> None:
    """Raise an error where the default file system is local and executors run on other hosts."""
    if scheme == "file" and not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: "
                         "the default file system is each host's own disk")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/qualis/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable when no folder is set on the context."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder.

    Used where a result is read several times or where its partitioning must
    stay fixed between two passes (positional numbering).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='qualis-')}/{root.name}", "zip", root.parent, root.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
